-- uses: steal_attempts
SELECT runnerid, startbase, count(*) AS attempts, count(*) FILTER (NOT is_out) AS steals,
    count(*) FILTER (is_out) AS caught, steals / attempts AS success_rate
FROM steal_attempts
GROUP BY runnerid, startbase
