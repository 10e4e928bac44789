-- The outcome of a strict load of each feed. Numbering the games of all feeds anew keeps the feeds apart.
-- uses: discover_snapshots, scan_games, scan_linescores, scan_runners, check_csv_types
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY feed, gamepk) AS game_no
    FROM (SELECT DISTINCT feed, gamepk FROM scan_games WHERE gamepk IS NOT NULL)
), raw_games AS (
    SELECT line_no AS src_seq, * EXCLUDE (feed, line_no, game_no) REPLACE (game_no AS gamepk)
    FROM scan_games JOIN numbered USING (feed, gamepk)
), raw_linescores AS (
    SELECT line_no AS src_seq, * REPLACE (game_no AS gamepk) FROM scan_linescores JOIN numbered USING (feed, gamepk)
), raw_runners AS (
    SELECT line_no AS src_seq, * REPLACE (game_no AS gamepk) FROM scan_runners JOIN numbered USING (feed, gamepk)
), steps (step, table_name, kind) AS (
    VALUES (1, 'game', 'games'), (2, 'linescore', 'linescores'), (3, 'runner_play', 'runners')
), built_rows AS (
    SELECT feed, latest.snapshot, kind, src_seq AS line_no, step
    FROM (${line_outcomes}) AS line
    JOIN (${latest_snapshot}) AS latest USING (gamepk)
    JOIN numbered ON game_no = line.gamepk
    JOIN steps USING (table_name)
    WHERE outcome = 'loaded'
), failures AS (
    SELECT feed, step
    FROM (
        SELECT table_name, key_text FROM (${check_primary_keys})
        UNION ALL SELECT table_name, key_text FROM (${broken_rules})
    )
    JOIN numbered ON game_no = split_part(key_text, '/', 1)::BIGINT
    JOIN steps USING (table_name)
    UNION ALL
    SELECT feed, step
    FROM built_rows JOIN check_csv_types USING (feed, snapshot, kind, line_no)
    WHERE kind <> 'runners' OR column_name = 'isout'
), runs AS (
    SELECT feed, unnest([1, 2, 3]) AS step, feed IN (SELECT feed FROM numbered) AS has_games,
        (SELECT min(step) FROM failures WHERE failures.feed = feeds.feed) AS failed_step
    FROM (SELECT DISTINCT feed FROM discover_snapshots) AS feeds
)
SELECT feed, table_name,
    CASE
        WHEN NOT has_games OR step > failed_step THEN 'not_run'
        WHEN step = failed_step THEN 'rejected'
        ELSE 'loaded'
    END AS status,
    if(status = 'loaded', coalesce(built, 0), 0) AS stored_rows
FROM runs
JOIN steps USING (step)
LEFT JOIN (SELECT feed, step, count(*) AS built FROM built_rows GROUP BY ALL) USING (feed, step)
