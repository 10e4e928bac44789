WITH arrivals AS (
    SELECT gamepk, snapshot, 'games' AS kind, awayteamscore IS NOT NULL AND hometeamscore IS NOT NULL AS has_score
    FROM raw_games
    UNION ALL SELECT gamepk, snapshot, 'linescores', false FROM raw_linescores
    UNION ALL SELECT gamepk, snapshot, 'runners', false FROM raw_runners
)
SELECT gamepk, snapshot, count(*) FILTER (kind = 'games') AS game_rows,
    count(*) FILTER (kind = 'linescores') AS linescore_rows, count(*) FILTER (kind = 'runners') AS runner_rows,
    CASE
        WHEN game_rows = 0 THEN 'unlisted'
        WHEN bool_or(has_score) AND 0 IN (linescore_rows, runner_rows) THEN 'children_missing'
    END AS problem
FROM arrivals
WHERE gamepk IS NOT NULL
GROUP BY gamepk, snapshot
HAVING problem IS NOT NULL
