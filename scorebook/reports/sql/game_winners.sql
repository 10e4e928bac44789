-- The side with the higher score in each game.
-- uses: game
SELECT gamepk,
    if(hometeamscore > awayteamscore, hometeamid, awayteamid) AS team_id,
    if(hometeamscore > awayteamscore, hometeamname, awayteamname) AS team_name
FROM game
WHERE hometeamscore <> awayteamscore
