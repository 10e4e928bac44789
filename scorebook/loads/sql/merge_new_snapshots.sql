-- uses: stored_games
SELECT gamepk,
    CASE
        WHEN snapshot < '2030-07-01' THEN 'kept'
        WHEN gamepk IN (SELECT gamepk FROM raw_games WHERE snapshot < '2030-07-01') THEN 'replaced'
        ELSE 'inserted'
    END AS action,
    snapshot, awayteamscore, hometeamscore, halves, plays
FROM stored_games
