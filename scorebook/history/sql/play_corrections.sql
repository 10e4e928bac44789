-- uses: listings
WITH relisted AS (
    SELECT gamepk, list(snapshot ORDER BY snapshot DESC) AS snapshots FROM listings GROUP BY gamepk HAVING count(*) > 1
), plays AS (
    SELECT gamepk, atbatindex, playindex, runnerid, snapshot, event,
        struct_pack(*COLUMNS(* EXCLUDE (src_seq, snapshot))) AS content
    FROM raw_runners
    WHERE atbatindex IS NOT NULL AND playindex IS NOT NULL AND runnerid IS NOT NULL
    QUALIFY src_seq = max(src_seq) OVER (PARTITION BY gamepk, snapshot, atbatindex, playindex, runnerid)
), newer AS (
    SELECT plays.* FROM plays JOIN relisted USING (gamepk) WHERE snapshot = snapshots[1]
), older AS (
    SELECT plays.* FROM plays JOIN relisted USING (gamepk) WHERE snapshot = snapshots[2]
)
SELECT gamepk, atbatindex, playindex, runnerid,
    CASE WHEN older.snapshot IS NULL THEN 'added' WHEN newer.snapshot IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    older.event AS old_event, newer.event AS new_event
FROM older FULL JOIN newer USING (gamepk, atbatindex, playindex, runnerid)
WHERE older.content IS DISTINCT FROM newer.content
