-- uses: team_entries
SELECT grouping(team_id, gametype, side)::INT AS rolled_up, team_id, gametype, side, count(*) AS entries,
    count(*) FILTER (scored > conceded) AS wins, sum(scored)::BIGINT AS runs_for, sum(conceded)::BIGINT AS runs_against
FROM team_entries
GROUP BY CUBE (team_id, gametype, side)
HAVING entries > 0
