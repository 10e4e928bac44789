-- The played halves of games with a known winner.
-- uses: game_winners, linescore
SELECT gamepk, inning, half, battingteamid, battingteam_score_diff AS margin, battingteamid = team_id AS won
FROM linescore JOIN game_winners USING (gamepk)
WHERE team_id IS NOT NULL AND runs IS NOT NULL AND margin IS NOT NULL
