-- uses: table_sizes
SELECT table_name, row_count, row_count AS distinct_keys, games, if(table_name = 'game', 1, 2) AS completed_in_run
FROM table_sizes
