-- Regular-season steals per runner id and name.
-- uses: classified_plays, game
SELECT runnerid, runnerfullname, count(*) AS stolen_bases
FROM classified_plays
WHERE is_steal AND gamepk IN (SELECT gamepk FROM game WHERE gametype = 'R')
GROUP BY ALL
