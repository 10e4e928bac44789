-- uses: game_winners, linescore
WITH worst AS (
    SELECT gamepk, battingteamid, team_id, min(battingteam_score_diff) AS max_deficit
    FROM linescore JOIN game_winners USING (gamepk)
    WHERE team_id IS NOT NULL
    GROUP BY ALL
)
SELECT max_deficit, count(*) AS teams_behind, count(*) FILTER (battingteamid = team_id) AS comebacks,
    comebacks / teams_behind AS comeback_rate
FROM worst
WHERE max_deficit < 0
GROUP BY max_deficit
