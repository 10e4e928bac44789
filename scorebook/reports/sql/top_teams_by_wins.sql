-- uses: team_wins
SELECT * FROM team_wins ORDER BY wins DESC, team_id NULLS LAST, team NULLS LAST LIMIT 5
