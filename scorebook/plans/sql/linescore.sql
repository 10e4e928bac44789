-- Each half with the batting team's score and margin from the game's earlier halves.
-- uses: two_team_lines
WITH halves AS (
    SELECT gamepk, inning, half, battingteamid, runs, hits, errors, leftonbase
    FROM two_team_lines
    WHERE inning IS NOT NULL AND half IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gamepk, inning, half ORDER BY src_seq DESC) = 1
), totals AS (
    SELECT this.*,
        coalesce(sum(earlier.runs) FILTER (earlier.battingteamid = this.battingteamid), 0) AS own,
        coalesce(sum(earlier.runs) FILTER (earlier.battingteamid <> this.battingteamid), 0) AS opposing,
        count(*) FILTER (earlier.battingteamid = this.battingteamid AND earlier.runs IS NULL) AS own_blanks,
        count(earlier.gamepk) FILTER (earlier.runs IS NULL) AS blanks
    FROM halves AS this
    LEFT JOIN halves AS earlier
        ON earlier.gamepk = this.gamepk AND (earlier.inning, earlier.half) < (this.inning, this.half)
    GROUP BY ALL
)
SELECT gamepk, inning, half, battingteamid, runs, hits, errors, leftonbase,
    CASE WHEN own_blanks = 0 THEN own END::BIGINT AS battingteam_score,
    CASE WHEN blanks = 0 THEN own - opposing END::BIGINT AS battingteam_score_diff
FROM totals
