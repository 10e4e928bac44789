-- uses: team_entries
SELECT team_id AS team_a, opponent_id AS team_b, count(*) AS games, count(*) FILTER (scored > conceded) AS a_wins,
    count(*) FILTER (scored < conceded) AS b_wins, count(*) FILTER (scored = conceded) AS ties,
    sum(scored)::BIGINT AS a_runs, sum(conceded)::BIGINT AS b_runs
FROM team_entries
WHERE team_id < opponent_id
GROUP BY ALL
