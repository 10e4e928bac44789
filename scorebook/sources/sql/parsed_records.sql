-- One row per record, with its convertible fields by column name.
-- uses: parsed_fields
SELECT feed, snapshot, kind, line_no, map(list(column_name), list(accepted_value)) AS field
FROM parsed_fields
GROUP BY ALL
