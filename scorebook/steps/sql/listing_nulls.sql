WITH game AS (
    SELECT * EXCLUDE (src_seq, snapshot) FROM raw_games
)
SELECT column_name, null_count FROM (${check_required_columns}) WHERE table_name = 'game'
