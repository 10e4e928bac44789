-- Regular-season wins per team id and name.
-- uses: game, game_winners
SELECT team_id, team_name AS team, count(*) AS wins
FROM game_winners JOIN game USING (gamepk)
WHERE gametype = 'R'
GROUP BY ALL
