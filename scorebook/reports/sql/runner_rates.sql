-- The four rates of every runner with over ten plays. Integer division makes halves go up exactly.
-- uses: runner_counters
WITH qualified AS (
    SELECT *, nullif(successful_stolen_bases + caught_stealing, 0) AS attempts
    FROM runner_counters
    WHERE total_plays > 10
)
SELECT runnerid, runnerfullname,
    (20000 * aggressive_runs + total_plays) // (2 * total_plays) / 10000 AS aggressive_run_percentage,
    (20000 * successful_stolen_bases + attempts) // (2 * attempts) / 10000 AS stolen_base_success_rate,
    (20000 * extra_bases_taken_on_singles + total_plays) // (2 * total_plays) / 10000
        AS extra_bases_on_singles_percentage,
    (20000 * extra_bases_taken_on_doubles + total_plays) // (2 * total_plays) / 10000
        AS extra_bases_on_doubles_percentage
FROM qualified
