-- uses: base_spellings
SELECT column_name, raw_value, station AS normalized, station IN ('B', '1B', '2B', '3B', 'HM') AS is_known,
    count(*) AS row_count, min(snapshot) AS first_snapshot
FROM (UNPIVOT raw_runners ON start_text, end_text, outbase INTO NAME column_name VALUE raw_value)
JOIN base_spellings ON spelling = raw_value
GROUP BY ALL
