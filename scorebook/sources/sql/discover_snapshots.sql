WITH folders AS (
    SELECT DISTINCT split_part(file_path, '/', 1) AS feed, split_part(file_path, '/', 2) AS snapshot
    FROM feed_files
    WHERE len(string_split(file_path, '/')) >= 3
), expected AS (
    SELECT *, concat(feed, '/', snapshot, '/sport_1/', kind, '.csv') AS file_path
    FROM (SELECT *, unnest(['games', 'linescores', 'runners']) AS kind FROM folders)
)
SELECT expected.*, modified_at IS NOT NULL AS present,
    CASE WHEN present THEN coalesce(strlen(file_text), 0) END AS size_bytes
FROM expected LEFT JOIN feed_files USING (file_path)
