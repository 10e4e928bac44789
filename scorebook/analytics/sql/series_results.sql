-- uses: team_entries
WITH gaps AS (
    SELECT *, officialdate - lag(officialdate) OVER (PARTITION BY hometeamid, awayteamid ORDER BY officialdate) AS gap
    FROM team_entries
    WHERE side = 'home' AND officialdate IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY hometeamid, awayteamid ORDER BY officialdate) AS series
    FROM gaps
)
SELECT hometeamid, awayteamid, min(officialdate) AS first_date, max(officialdate) AS last_date, count(*) AS games,
    count(*) FILTER (scored > conceded) AS home_wins, count(*) FILTER (scored < conceded) AS away_wins,
    games >= 2 AND games IN (home_wins, away_wins) AS is_sweep
FROM numbered
GROUP BY hometeamid, awayteamid, series
