-- uses: game, linescore, runner_play
SELECT 'game' AS table_name, count(*) AS row_count, count(DISTINCT gamepk) AS games, 16 AS column_count FROM game
UNION ALL SELECT 'linescore', count(*), count(DISTINCT gamepk), 10 FROM linescore
UNION ALL SELECT 'runner_play', count(*), count(DISTINCT gamepk), 15 FROM runner_play
