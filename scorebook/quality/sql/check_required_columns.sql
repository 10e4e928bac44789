-- uses: table_rules, broken_rules
SELECT table_name, column_name, count(key_text) AS null_count
FROM table_rules LEFT JOIN broken_rules USING (table_name, column_name, rule_name)
WHERE rule_name = 'required'
GROUP BY ALL
