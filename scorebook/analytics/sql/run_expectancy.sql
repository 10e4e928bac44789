-- uses: at_bat_states
WITH remaining AS (
    SELECT outs, bases,
        sum(runs) OVER (
            PARTITION BY gamepk, inning, half ORDER BY atbatindex ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
        ) AS runs
    FROM at_bat_states
)
SELECT outs, bases, count(*) AS at_bats, avg(runs) AS mean_runs, count(*) FILTER (runs > 0) / at_bats AS scoring_share
FROM remaining
GROUP BY outs, bases
