-- uses: classified_plays, at_bat_states, linescore
SELECT battingteamid AS team_id, ['behind', 'level', 'ahead'][sign(battingteam_score_diff) + 2] AS situation,
    count(*) AS plays, count(*) FILTER (is_aggressive) AS aggressive_runs,
    count(*) FILTER (is_out) AS outs_on_bases, count(*) FILTER (is_steal) AS steals
FROM classified_plays JOIN at_bat_states USING (gamepk, atbatindex) JOIN linescore USING (gamepk, inning, half)
WHERE startbase IN ('1B', '2B', '3B') AND battingteam_score_diff IS NOT NULL
GROUP BY ALL
