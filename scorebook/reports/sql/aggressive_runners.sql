-- uses: runner_rates
SELECT *
FROM runner_rates
ORDER BY 3 DESC, 4 DESC NULLS FIRST, 5 DESC, 6 DESC, runnerid, runnerfullname NULLS LAST
LIMIT 10
