-- The six reports over the rows that break no rule.
-- uses: valid_game, valid_linescore, valid_runner_play
WITH game AS (
    SELECT * FROM valid_game
), linescore AS (
    SELECT * FROM valid_linescore
), runner_play AS (
    SELECT * FROM valid_runner_play
)
SELECT * FROM (${report_digest})
