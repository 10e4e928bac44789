-- uses: broken_rules
SELECT table_name, key_text, string_agg(DISTINCT column_name, ',' ORDER BY column_name) AS bad_columns
FROM broken_rules
GROUP BY ALL
