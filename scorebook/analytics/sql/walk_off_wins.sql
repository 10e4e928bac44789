-- uses: game, linescore
WITH last_halves AS (
    SELECT * FROM linescore QUALIFY row_number() OVER (PARTITION BY gamepk ORDER BY inning DESC, half DESC) = 1
)
SELECT gamepk, hometeamid AS team_id, inning, runs, battingteam_score_diff AS margin_before,
    inning > scheduledinnings AS in_extra_innings
FROM last_halves JOIN game USING (gamepk)
WHERE hometeamscore > awayteamscore AND half = 1 AND battingteamid = hometeamid AND inning >= scheduledinnings
    AND margin_before <= 0 AND margin_before + runs > 0
