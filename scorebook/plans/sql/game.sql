-- Each game as last listed by its latest snapshot.
SELECT * EXCLUDE (src_seq, snapshot)
FROM raw_games
WHERE gamepk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gamepk ORDER BY snapshot DESC, src_seq DESC) = 1
