-- Every value of the three built tables as text, with its row's key.
-- uses: game, linescore, runner_play
SELECT 'game' AS table_name, *
FROM (SELECT concat(gamepk) AS key_text, COLUMNS(*)::VARCHAR FROM game)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE key_text)))
UNION ALL
SELECT 'linescore', *
FROM (SELECT concat_ws('/', gamepk, inning, half) AS key_text, COLUMNS(*)::VARCHAR FROM linescore)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE key_text)))
UNION ALL
SELECT 'runner_play', *
FROM (
    SELECT concat_ws('/', gamepk, atbatindex, playindex, runnerid) AS key_text, COLUMNS(*)::VARCHAR FROM runner_play
)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE key_text)))
