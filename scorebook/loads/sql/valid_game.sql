-- uses: game, broken_rules
SELECT * FROM game ANTI JOIN broken_rules ON key_text = gamepk::VARCHAR
