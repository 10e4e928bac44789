-- The keyed runner lines of each game's latest snapshot.
-- uses: latest_snapshot, described_lines
SELECT *
FROM described_lines SEMI JOIN latest_snapshot USING (gamepk, snapshot)
WHERE atbatindex IS NOT NULL AND playindex IS NOT NULL AND runnerid IS NOT NULL
