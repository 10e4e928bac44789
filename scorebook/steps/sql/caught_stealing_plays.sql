-- uses: runner_play, classified_plays
SELECT runner_play.*
FROM runner_play JOIN classified_plays USING (gamepk, atbatindex, playindex, runnerid)
WHERE is_failed_steal
