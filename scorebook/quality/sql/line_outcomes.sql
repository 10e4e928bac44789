-- What becomes of every raw line.
-- uses: latest_snapshot, two_team_lines
WITH lines AS (
    SELECT 'game' AS table_name, src_seq, snapshot, gamepk, [gamepk] AS key_parts FROM raw_games
    UNION ALL SELECT 'linescore', src_seq, snapshot, gamepk, [gamepk, inning, half] FROM raw_linescores
    UNION ALL SELECT 'runner_play', src_seq, snapshot, gamepk, [gamepk, atbatindex, playindex, runnerid]
    FROM raw_runners
)
SELECT table_name, src_seq, gamepk, key_parts,
    CASE
        WHEN latest.snapshot IS NULL THEN 'no_game'
        WHEN latest.snapshot <> lines.snapshot THEN 'other_snapshot'
        WHEN table_name = 'linescore' AND gamepk NOT IN (SELECT gamepk FROM two_team_lines) THEN 'team_count'
        WHEN list_count(key_parts) < len(key_parts) THEN 'null_key'
        WHEN src_seq < max(src_seq) OVER (PARTITION BY table_name, lines.snapshot, key_parts) THEN 'repeated_key'
        ELSE 'loaded'
    END AS outcome
FROM lines LEFT JOIN latest_snapshot AS latest USING (gamepk)
