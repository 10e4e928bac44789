-- uses: parsed_fields
SELECT feed, snapshot, kind, line_no, column_name, raw_value
FROM parsed_fields
WHERE raw_value IS NOT NULL AND accepted_value IS NULL
