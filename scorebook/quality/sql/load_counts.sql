-- uses: line_outcomes
SELECT table_name, outcome, count(*) AS row_count, count(DISTINCT gamepk) AS games
FROM line_outcomes
GROUP BY ALL
