-- The values in each column of the rows that break no rule.
-- uses: valid_game, valid_linescore, valid_runner_play
WITH counts AS (
    SELECT 'game' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM valid_game
    UNION ALL BY NAME
    SELECT 'linescore' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM valid_linescore
    UNION ALL BY NAME
    SELECT 'runner_play' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM valid_runner_play
)
SELECT table_name, column_name, tally[1] AS row_count, tally[2] AS non_null_values, tally[3] AS distinct_values
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE tally)
