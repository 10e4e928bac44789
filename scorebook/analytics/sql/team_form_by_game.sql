-- uses: team_entries
SELECT team_id, gamepk, row_number() OVER in_order AS game_no,
    count(*) FILTER (scored > conceded) OVER earlier AS wins_before,
    count(*) FILTER (scored < conceded) OVER earlier AS losses_before,
    count(*) FILTER (scored > conceded) OVER last_ten AS wins_last_ten,
    coalesce(sum(scored - conceded) OVER last_ten, 0)::BIGINT AS margin_last_ten,
    (timezone('UTC', gamedate)::DATE - lag(timezone('UTC', gamedate)::DATE) OVER in_order)::INT AS rest_days
FROM team_entries
WHERE gamedate IS NOT NULL
WINDOW in_order AS (PARTITION BY team_id ORDER BY gamedate, gamepk),
    earlier AS (PARTITION BY team_id ORDER BY gamedate, gamepk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    last_ten AS (PARTITION BY team_id ORDER BY gamedate, gamepk ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
