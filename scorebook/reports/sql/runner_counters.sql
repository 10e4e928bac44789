-- uses: classified_plays
SELECT runnerid, runnerfullname,
    count(*) FILTER (is_aggressive) AS aggressive_runs,
    count(*) FILTER (is_steal) AS successful_stolen_bases,
    count(*) FILTER (is_failed_steal) AS caught_stealing,
    count(*) FILTER (is_extra_on_single) AS extra_bases_taken_on_singles,
    count(*) FILTER (is_extra_on_double) AS extra_bases_taken_on_doubles,
    count(*) AS total_plays
FROM classified_plays
GROUP BY ALL
