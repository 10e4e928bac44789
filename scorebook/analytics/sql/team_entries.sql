-- Each played game once per team.
-- uses: game
SELECT *,
    if(side = 'home', hometeamid, awayteamid) AS team_id,
    if(side = 'home', awayteamid, hometeamid) AS opponent_id,
    if(side = 'home', hometeamscore, awayteamscore)::BIGINT AS scored,
    if(side = 'home', awayteamscore, hometeamscore)::BIGINT AS conceded
FROM (SELECT *, unnest(['away', 'home']) AS side FROM game)
WHERE awayteamscore IS NOT NULL AND hometeamscore IS NOT NULL AND awayteamid <> hometeamid
