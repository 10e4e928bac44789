-- uses: line_outcomes
SELECT table_name,
    array_to_string([coalesce(part::VARCHAR, 'null') FOR part IN key_parts], '/') AS key_text,
    if(outcome = 'null_key', 'null_key', 'repeated') AS problem,
    count(*) AS row_count
FROM line_outcomes
WHERE outcome IN ('null_key', 'repeated_key', 'loaded')
GROUP BY 1, 2, 3
HAVING problem = 'null_key' OR (row_count > 1 AND table_name <> 'runner_play')
