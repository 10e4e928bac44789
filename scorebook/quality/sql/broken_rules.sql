-- One row for each rule that a row of a built table breaks.
-- uses: table_cells, table_rules
SELECT table_name, key_text, column_name, rule_name
FROM table_cells JOIN table_rules USING (table_name, column_name)
WHERE CASE rule_name
    WHEN 'required' THEN cell IS NULL
    WHEN 'max_length' THEN length(cell) > max_length
    ELSE NOT regexp_full_match(cell, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
END
