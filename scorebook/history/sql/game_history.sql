-- uses: listings
WITH contents AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (snapshot))) AS content FROM listings
), changes AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY gamepk ORDER BY snapshot) AS changed
    FROM contents
), numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER (PARTITION BY gamepk ORDER BY snapshot))::INT AS version_no FROM changes
)
SELECT gamepk, version_no, min(snapshot) AS valid_from,
    lead(min(snapshot)) OVER (PARTITION BY gamepk ORDER BY version_no) AS valid_to,
    count(*) AS listings, gamedate, detailedstate, awayteamscore, hometeamscore
FROM numbered
GROUP BY gamepk, version_no, gamedate, detailedstate, awayteamscore, hometeamscore
