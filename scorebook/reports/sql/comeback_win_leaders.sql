-- uses: comeback_wins
SELECT team_id, team_name, count(*) AS come_from_behind_wins
FROM comeback_wins
GROUP BY ALL
ORDER BY come_from_behind_wins DESC, team_id, team_name NULLS LAST
LIMIT 5
