-- uses: runner_play
SELECT runnerid, count(*) AS risp_plays, count(*) FILTER (is_out) AS put_out,
    count(*) FILTER (endbase = 'HM' AND is_out IS NOT TRUE) AS scored, scored / risp_plays AS scoring_rate,
    scoring_rate / nullif(sum(scored) OVER () / sum(risp_plays) OVER (), 0) AS relative_rate
FROM runner_play
WHERE is_risp
GROUP BY runnerid
