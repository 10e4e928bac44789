-- uses: runner_counters
SELECT runnerid, runnerfullname, extra_bases_taken_on_singles + extra_bases_taken_on_doubles AS extra_bases_taken
FROM runner_counters
WHERE extra_bases_taken > 0
ORDER BY extra_bases_taken DESC, runnerid, runnerfullname NULLS LAST
LIMIT 10
