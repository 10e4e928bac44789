-- uses: team_entries
WITH at_home AS (
    SELECT team_id, venueid, count(*) AS home_games, avg(scored + conceded) AS home_mean_runs
    FROM team_entries
    WHERE gametype = 'R' AND side = 'home' AND venueid IS NOT NULL
    GROUP BY ALL
), away AS (
    SELECT team_id, count(*) AS games, avg(scored + conceded) AS road_mean_runs
    FROM team_entries
    WHERE gametype = 'R' AND side = 'away'
    GROUP BY ALL
)
SELECT at_home.*, coalesce(games, 0) AS road_games, road_mean_runs,
    home_mean_runs / nullif(road_mean_runs, 0) AS park_factor
FROM at_home LEFT JOIN away USING (team_id)
