WITH RECURSIVE batches AS (
    SELECT snapshot[:7] AS batch, list(DISTINCT gamepk) AS keys FROM raw_games WHERE gamepk IS NOT NULL GROUP BY 1
), offers AS (
    SELECT *, row_number() OVER (ORDER BY attempt, batch) AS turn
    FROM (SELECT *, unnest([1, 2]) AS attempt FROM batches)
), outcomes (turn, conflicting_keys, stored) AS (
    SELECT 0::BIGINT, 0::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT offers.turn, len(list_intersect(keys, stored)), if(list_has_any(keys, stored), stored, stored || keys)
    FROM outcomes JOIN offers ON offers.turn = outcomes.turn + 1
)
SELECT attempt, batch, len(keys) AS offered_rows, conflicting_keys, conflicting_keys = 0 AS accepted,
    len(stored) AS stored_rows
FROM offers JOIN outcomes USING (turn)
