-- uses: runner_play
SELECT eventtype, startbase, endbase, is_out IS TRUE AS put_out, count(*) AS plays,
    count(*) / sum(count(*)) OVER (PARTITION BY eventtype, startbase) AS share
FROM runner_play
WHERE eventtype IS NOT NULL
GROUP BY 1, 2, 3, 4
