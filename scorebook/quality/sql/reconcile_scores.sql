-- uses: game, linescore, runner_play
WITH by_line AS (
    SELECT gamepk,
        coalesce(sum(runs) FILTER (half = 0), 0)::BIGINT AS line_away,
        coalesce(sum(runs) FILTER (half = 1), 0)::BIGINT AS line_home
    FROM linescore
    GROUP BY gamepk
), by_runners AS (
    SELECT gamepk, count(*) FILTER (endbase = 'HM' AND is_out IS NOT TRUE) AS runner_runs
    FROM runner_play
    GROUP BY gamepk
)
SELECT gamepk, awayteamscore, hometeamscore, line_away, line_home, runner_runs
FROM game LEFT JOIN by_line USING (gamepk) LEFT JOIN by_runners USING (gamepk)
WHERE awayteamscore IS NOT NULL AND hometeamscore IS NOT NULL
    AND (line_away <> awayteamscore OR line_home <> hometeamscore
        OR runner_runs <> awayteamscore::BIGINT + hometeamscore)
