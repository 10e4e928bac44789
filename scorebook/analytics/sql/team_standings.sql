-- uses: team_entries
SELECT team_id, count(*) AS games, count(*) FILTER (scored > conceded) AS wins,
    count(*) FILTER (scored < conceded) AS losses, count(*) FILTER (scored = conceded) AS ties,
    sum(scored)::BIGINT AS runs_for, sum(conceded)::BIGINT AS runs_against,
    wins / nullif(wins + losses, 0) AS win_share, rank() OVER (ORDER BY wins DESC) AS place
FROM team_entries
WHERE gametype = 'R'
GROUP BY team_id
