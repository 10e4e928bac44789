-- uses: linescore, broken_rules
SELECT * FROM linescore ANTI JOIN broken_rules ON key_text = concat_ws('/', gamepk, inning, half)
