-- What a load of all feeds together finds, stores, quarantines and skips.
-- uses: scan_games, scan_linescores, scan_runners, check_csv_types, skipped_inputs
WITH raw_games AS (
    SELECT (feed, line_no) AS src_seq, * EXCLUDE (feed, line_no) FROM scan_games
), raw_linescores AS (
    SELECT (feed, line_no) AS src_seq, * EXCLUDE (feed, line_no) FROM scan_linescores
), raw_runners AS (
    SELECT (feed, line_no) AS src_seq, * EXCLUDE (feed, line_no) FROM scan_runners
), shapes (table_name, kind, column_count) AS (
    VALUES ('game', 'games', 16), ('linescore', 'linescores', 10), ('runner_play', 'runners', 15)
), unconverted AS (
    SELECT table_name, snapshot, (feed, line_no) AS src_seq
    FROM check_csv_types JOIN shapes USING (kind)
    WHERE kind <> 'runners' OR column_name = 'isout'
), built AS (
    SELECT table_name, gamepk, array_to_string(key_parts, '/') AS key_text, src_seq, latest.snapshot
    FROM (${line_outcomes}) JOIN (${latest_snapshot}) AS latest USING (gamepk)
    WHERE outcome = 'loaded'
), stored AS (
    SELECT *
    FROM built
    ANTI JOIN unconverted USING (table_name, snapshot, src_seq)
    ANTI JOIN (${broken_rules}) USING (table_name, key_text)
)
SELECT table_name, count(gamepk) AS row_count, count(DISTINCT gamepk) AS games, column_count,
    (SELECT count(DISTINCT gamepk) FROM raw_games) AS games_found,
    (SELECT count(*) FROM built WHERE built.table_name = shapes.table_name) - count(gamepk) AS quarantined_rows,
    (SELECT count(*) FROM skipped_inputs WHERE skipped_inputs.kind = shapes.kind) AS skipped_inputs
FROM shapes LEFT JOIN stored USING (table_name)
WHERE EXISTS (FROM built)
GROUP BY table_name, kind, column_count
