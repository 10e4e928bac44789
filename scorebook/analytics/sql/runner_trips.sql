-- uses: runner_play
WITH marked AS (
    SELECT *,
        startbase = 'B' OR lag(is_out IS TRUE OR endbase = 'HM', 1, true)
            OVER (PARTITION BY gamepk, runnerid ORDER BY atbatindex, playindex) AS starts_trip
    FROM runner_play
), numbered AS (
    SELECT *, (atbatindex, playindex) AS moment,
        count(*) FILTER (starts_trip) OVER (PARTITION BY gamepk, runnerid ORDER BY atbatindex, playindex) AS trip_no
    FROM marked
)
SELECT gamepk, runnerid, trip_no, min(atbatindex) AS first_atbatindex, count(*) AS plays,
    first(startbase ORDER BY moment) || '>' || string_agg(endbase, '>' ORDER BY moment) AS route,
    last(CASE WHEN is_out THEN 'out' WHEN endbase = 'HM' THEN 'scored' ELSE 'left_on' END ORDER BY moment) AS outcome
FROM numbered
GROUP BY gamepk, runnerid, trip_no
