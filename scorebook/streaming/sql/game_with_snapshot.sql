-- uses: game, latest_snapshot
SELECT * FROM game JOIN latest_snapshot USING (gamepk)
