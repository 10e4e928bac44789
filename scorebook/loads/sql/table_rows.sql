-- Every row of the three tables, as its key and the text of all its values.
-- uses: game, linescore, runner_play
SELECT 'game' AS table_name, gamepk, '' AS row_key, to_json(game)::VARCHAR AS row_text FROM game
UNION ALL SELECT 'linescore', gamepk, concat_ws('/', inning, half), to_json(linescore) FROM linescore
UNION ALL SELECT 'runner_play', gamepk, concat_ws('/', atbatindex, playindex, runnerid), to_json(runner_play)
FROM runner_play
