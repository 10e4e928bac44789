-- uses: classified_plays, game
SELECT strftime(officialdate, '%Y-%m') AS game_month, runnerid, count(*) AS steals,
    rank() OVER (PARTITION BY game_month ORDER BY steals DESC) AS place,
    (sum(steals) OVER (PARTITION BY runnerid ORDER BY game_month))::BIGINT AS steals_to_date
FROM classified_plays JOIN game USING (gamepk)
WHERE is_steal AND gametype = 'R' AND officialdate IS NOT NULL
GROUP BY game_month, runnerid
QUALIFY place <= 3
