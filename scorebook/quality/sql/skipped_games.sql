-- uses: line_outcomes, latest_snapshot
WITH mentions AS (
    SELECT table_name, gamepk, outcome FROM line_outcomes WHERE table_name <> 'game' AND gamepk IS NOT NULL
    UNION ALL SELECT unnest(['linescore', 'runner_play']), gamepk, NULL FROM latest_snapshot
)
SELECT table_name, gamepk,
    CASE
        WHEN bool_or(outcome = 'no_game') THEN 'unlisted'
        WHEN count(outcome) = 0 THEN 'no_rows'
        WHEN bool_and(outcome = 'other_snapshot') THEN 'other_snapshot'
        WHEN bool_or(outcome = 'team_count') THEN 'team_count'
        ELSE 'null_key'
    END AS reason,
    count(outcome) AS raw_rows
FROM mentions
GROUP BY table_name, gamepk
HAVING count(*) FILTER (outcome = 'loaded') = 0
