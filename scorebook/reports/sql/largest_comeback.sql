-- uses: comeback_wins
SELECT * FROM comeback_wins ORDER BY max_deficit, gamepk LIMIT 1
