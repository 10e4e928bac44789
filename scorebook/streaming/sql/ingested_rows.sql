-- uses: parsed_fields
SELECT feed, snapshot, kind, count(*) AS row_count, count(DISTINCT accepted_value::BIGINT) AS games
FROM parsed_fields
WHERE column_name = 'gamepk'
GROUP BY ALL
