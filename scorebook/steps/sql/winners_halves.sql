-- uses: linescore, game_winners
SELECT gamepk, inning, half, team_id, team_name, battingteam_score_diff
FROM linescore JOIN game_winners USING (gamepk)
WHERE battingteamid = team_id
