-- uses: linescore
WITH leads AS (
    SELECT *,
        sum(coalesce(runs, 0)::BIGINT * if(half = 0, 1, -1)) OVER (PARTITION BY gamepk ORDER BY inning, half) AS gap
    FROM linescore
), compared AS (
    SELECT *, lag(gap) OVER in_order AS gap_before, lag(nullif(gap, 0) IGNORE NULLS) OVER in_order AS last_lead
    FROM leads
    WINDOW in_order AS (PARTITION BY gamepk ORDER BY inning, half)
)
SELECT gamepk, count(*) FILTER (gap * last_lead < 0) AS lead_changes,
    count(*) FILTER (gap = 0 AND gap_before <> 0) AS times_levelled,
    greatest(max(gap), 0)::BIGINT AS largest_away_lead, greatest(-min(gap), 0)::BIGINT AS largest_home_lead
FROM compared
GROUP BY gamepk
