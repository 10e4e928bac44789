-- uses: game, linescore
WITH halves AS (
    SELECT *,
        2 * inning::BIGINT + half - 1 AS number,
        lag(2 * inning::BIGINT + half - 1, 1, 0) OVER (PARTITION BY gamepk ORDER BY inning, half) AS number_before,
        row_number() OVER (PARTITION BY gamepk ORDER BY inning DESC, half DESC) AS from_the_end
    FROM linescore JOIN game USING (gamepk)
)
SELECT gamepk,
    count(*) FILTER (number <> number_before + 1) AS breaks,
    count(*) FILTER (battingteamid <> if(half = 0, awayteamid, hometeamid)) AS wrong_team,
    count(*) FILTER (runs IS NULL AND from_the_end > 1) AS early_blanks
FROM halves
GROUP BY gamepk
HAVING breaks + wrong_team + early_blanks > 0
