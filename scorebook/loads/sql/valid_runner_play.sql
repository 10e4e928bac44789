-- uses: runner_play, broken_rules
SELECT * FROM runner_play ANTI JOIN broken_rules ON key_text = concat_ws('/', gamepk, atbatindex, playindex, runnerid)
