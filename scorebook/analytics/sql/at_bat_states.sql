-- uses: runner_play
WITH counted AS (
    SELECT gamepk, atbatindex, count(*) FILTER (endbase = 'HM' AND is_out IS NOT TRUE) AS runs,
        (sum(count(*) FILTER (is_out)) OVER (PARTITION BY gamepk ORDER BY atbatindex) - count(*) FILTER (is_out))::INT
            AS outs_before
    FROM runner_play
    GROUP BY gamepk, atbatindex
), last_moves AS (
    SELECT this.gamepk, this.atbatindex, play.endbase, play.is_out
    FROM counted AS this
    JOIN counted AS earlier ON earlier.gamepk = this.gamepk AND earlier.outs_before // 3 = this.outs_before // 3
        AND earlier.atbatindex < this.atbatindex
    JOIN runner_play AS play ON play.gamepk = earlier.gamepk AND play.atbatindex = earlier.atbatindex
    QUALIFY row_number() OVER (
        PARTITION BY this.gamepk, this.atbatindex, play.runnerid ORDER BY play.atbatindex DESC, play.playindex DESC
    ) = 1
), occupied AS (
    SELECT gamepk, atbatindex,
        bit_or(CASE endbase WHEN '1B' THEN 1 WHEN '2B' THEN 2 WHEN '3B' THEN 4 ELSE 0 END) AS bases
    FROM last_moves
    WHERE is_out IS NOT TRUE
    GROUP BY ALL
)
SELECT gamepk, atbatindex, outs_before // 6 + 1 AS inning, outs_before // 3 % 2 AS half, outs_before % 3 AS outs,
    coalesce(bases, 0) AS bases, runs
FROM counted LEFT JOIN occupied USING (gamepk, atbatindex)
