-- The snapshot that each game's rows are taken from.
SELECT gamepk, max(snapshot) AS snapshot
FROM raw_games
WHERE gamepk IS NOT NULL
GROUP BY gamepk
