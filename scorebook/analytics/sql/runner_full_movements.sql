-- uses: runner_legs, last_legs
WITH starts AS (
    SELECT gamepk, atbatindex, playindex, runnerid, count(DISTINCT startbase) AS legs,
        arg_min(startbase, src_seq) AS first_startbase
    FROM runner_legs
    GROUP BY ALL
)
SELECT starts.*, startbase AS last_startbase, endbase, is_out,
    NOT is_home_run AND first_startbase <> startbase AND (first_startbase, endbase) IN (('1B', '3B'), ('2B', 'HM'))
        AS hidden_advance
FROM starts JOIN last_legs USING (gamepk, atbatindex, playindex, runnerid)
