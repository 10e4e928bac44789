-- The six reports over the valid rows of all feeds together.
-- uses: scan_games, scan_linescores, scan_runners
WITH raw_games AS (
    SELECT (feed, line_no) AS src_seq, * EXCLUDE (feed, line_no) FROM scan_games
), raw_linescores AS (
    SELECT (feed, line_no) AS src_seq, * EXCLUDE (feed, line_no) FROM scan_linescores
), raw_runners AS (
    SELECT (feed, line_no) AS src_seq, * EXCLUDE (feed, line_no) FROM scan_runners
)
SELECT * FROM (${valid_report_digest})
