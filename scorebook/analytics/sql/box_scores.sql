-- uses: linescore
WITH batting AS (
    SELECT gamepk, battingteamid AS team_id,
        string_agg(coalesce(runs::VARCHAR, 'x'), ' ' ORDER BY inning, half) AS run_line, count(*) AS halves,
        coalesce(sum(COLUMNS(['runs', 'hits', 'errors', 'leftonbase'])), 0)::BIGINT
    FROM linescore
    GROUP BY gamepk, battingteamid
)
SELECT own.* REPLACE (coalesce(other.errors, 0) AS errors)
FROM batting AS own LEFT JOIN batting AS other ON own.gamepk = other.gamepk AND own.team_id <> other.team_id
