-- uses: runner_counters
SELECT * FROM runner_counters WHERE total_plays > 10
