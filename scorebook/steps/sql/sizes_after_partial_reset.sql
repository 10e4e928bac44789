WITH linescore AS (
    SELECT gamepk FROM raw_linescores WHERE false
)
SELECT * FROM (${table_sizes})
