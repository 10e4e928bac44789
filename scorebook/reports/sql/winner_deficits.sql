-- uses: game_winners, linescore
SELECT winner.*,
    (SELECT min(battingteam_score_diff) FROM linescore WHERE gamepk = winner.gamepk AND battingteamid = winner.team_id)
        AS max_deficit
FROM game_winners AS winner
WHERE max_deficit IS NOT NULL
