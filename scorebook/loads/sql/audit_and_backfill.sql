-- uses: table_rows, punctual_table_rows
SELECT table_name, gamepk,
    count(*) FILTER (stored.row_text IS NULL) AS missing_rows,
    count(*) FILTER (built.row_text IS NULL) AS extra_rows,
    count(*) FILTER (stored.row_text <> built.row_text) AS changed_rows,
    count(built.row_text) AS stored_rows
FROM table_rows AS built FULL JOIN punctual_table_rows AS stored USING (table_name, gamepk, row_key)
GROUP BY table_name, gamepk
HAVING missing_rows + extra_rows + changed_rows > 0
