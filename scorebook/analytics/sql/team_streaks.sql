-- uses: team_entries
WITH outcomes AS (
    SELECT *, CASE WHEN scored > conceded THEN 'W' WHEN scored < conceded THEN 'L' ELSE 'T' END AS outcome,
        lag(outcome) OVER (PARTITION BY team_id ORDER BY gamedate, gamepk) AS outcome_before
    FROM team_entries
    WHERE gamedate IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (outcome IS DISTINCT FROM outcome_before) OVER (PARTITION BY team_id ORDER BY gamedate, gamepk)
            AS streak_no
    FROM outcomes
)
SELECT team_id, streak_no, outcome, count(*) AS games,
    first(gamepk ORDER BY gamedate, gamepk) AS first_gamepk, last(gamepk ORDER BY gamedate, gamepk) AS last_gamepk
FROM numbered
GROUP BY ALL
