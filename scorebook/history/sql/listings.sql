-- Each game as each snapshot last listed it.
SELECT * EXCLUDE (src_seq)
FROM raw_games
WHERE gamepk IS NOT NULL
QUALIFY src_seq = max(src_seq) OVER (PARTITION BY gamepk, snapshot)
