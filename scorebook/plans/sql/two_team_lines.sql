-- The line-score lines of each game's latest snapshot, for games in which exactly two known teams bat.
-- uses: latest_snapshot
SELECT *
FROM raw_linescores SEMI JOIN latest_snapshot USING (gamepk, snapshot)
QUALIFY count(DISTINCT battingteamid) OVER (PARTITION BY gamepk) = 2
    AND bool_and(battingteamid IS NOT NULL) OVER (PARTITION BY gamepk)
