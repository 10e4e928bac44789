-- uses: game
WITH RECURSIVE links (team_id, other_id) AS (
    SELECT awayteamid, hometeamid FROM game UNION SELECT hometeamid, awayteamid FROM game
), reached (team_id, other_id) AS (
    SELECT team_id, team_id FROM links WHERE team_id IS NOT NULL
    UNION
    SELECT reached.team_id, links.other_id FROM reached JOIN links ON links.team_id = reached.other_id
)
SELECT team_id, min(other_id) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached
GROUP BY team_id
