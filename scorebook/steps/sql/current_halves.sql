-- uses: latest_snapshot
SELECT * FROM raw_linescores SEMI JOIN latest_snapshot USING (gamepk, snapshot)
