-- uses: table_sizes
SELECT phase, table_name, if(phase IN ('loaded', 'reloaded'), row_count, 0) AS row_count, column_count
FROM (SELECT *, unnest(['created', 'loaded', 'reset', 'reloaded']) AS phase FROM table_sizes)
