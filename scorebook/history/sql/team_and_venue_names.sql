-- uses: game
WITH named (entity, entity_id, entity_name, officialdate) AS (
    SELECT 'team', awayteamid, awayteamname, officialdate FROM game
    UNION ALL SELECT 'team', hometeamid, hometeamname, officialdate FROM game
    UNION ALL SELECT 'venue', venueid, venuename, officialdate FROM game
)
SELECT entity, entity_id, entity_name, count(*) AS mentions,
    min(officialdate) AS first_date, max(officialdate) AS last_date,
    row_number() OVER (PARTITION BY entity, entity_id ORDER BY last_date DESC, mentions DESC, entity_name) = 1
        AS is_current
FROM named
WHERE entity_id IS NOT NULL AND entity_name IS NOT NULL AND officialdate IS NOT NULL
GROUP BY entity, entity_id, entity_name
