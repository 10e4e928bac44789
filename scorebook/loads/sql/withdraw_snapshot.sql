-- The games of the last snapshot, as a build without that snapshot would store them.
WITH every_listing AS (
    SELECT *, snapshot = max(snapshot) OVER () AS is_withdrawn FROM raw_games
), remaining AS (
    WITH raw_games AS (
        SELECT * EXCLUDE (is_withdrawn) FROM every_listing WHERE NOT is_withdrawn
    )
    SELECT * FROM (${stored_games})
)
SELECT gamepk, if(snapshot IS NULL, 'deleted', 'restored') AS action, snapshot, awayteamscore, hometeamscore,
    coalesce(halves, 0) AS halves, coalesce(plays, 0) AS plays
FROM (SELECT DISTINCT gamepk FROM every_listing WHERE is_withdrawn) LEFT JOIN remaining USING (gamepk)
WHERE gamepk IS NOT NULL
