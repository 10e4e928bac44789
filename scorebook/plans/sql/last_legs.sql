-- The last line for each play and runner.
-- uses: runner_legs
SELECT *
FROM runner_legs
QUALIFY src_seq = max(src_seq) OVER (PARTITION BY gamepk, atbatindex, playindex, runnerid)
