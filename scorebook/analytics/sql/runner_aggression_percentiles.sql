-- uses: classified_plays
SELECT runnerid, count(*) AS total_plays,
    (20000 * count(*) FILTER (is_aggressive) + total_plays) // (2 * total_plays) / 10000 AS aggressive_rate,
    percent_rank() OVER (ORDER BY aggressive_rate) AS percentile
FROM classified_plays
GROUP BY runnerid
HAVING total_plays > 10
