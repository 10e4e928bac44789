-- Every expected file as a list of lines, each a list of fields, and why it gives no rows, if so.
-- uses: discover_snapshots
WITH usual (kind, names) AS (
    VALUES
        ('games', 'gamePk,gameDate,officialDate,sportId,gameType,codedGameState,detailedState,awayteamid,'
            || 'awayteamname,awayteamscore,hometeamid,hometeamname,hometeamscore,venueid,venuename,scheduledInnings'),
        ('linescores', 'gamePk,inning,half,battingteamid,runs,hits,errors,leftOnBase'),
        ('runners', 'gamePk,atBatIndex,playIndex,playId,runnerid,runnerfullName,originBase,start,end,event,eventType,'
            || 'movementReason,isOut,outBase,outNumber,isScoringEvent,rbi,earned,teamUnearned,responsiblepitcherid')
), split AS (
    SELECT feed, snapshot, kind, file_path, present, string_split(names, ',') AS usual_header,
        [
            [
                if(field LIKE ',"%', replace(field[3:-2], '""', '"'), field[2:])
                FOR field IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^,]*)')
            ]
            FOR line IN string_split_regex(regexp_replace(coalesce(file_text, ''), '^\x{FEFF}', '') || chr(10), '\r?\n')
            IF line <> ''
        ] AS lines
    FROM discover_snapshots JOIN usual USING (kind) LEFT JOIN feed_files USING (file_path)
)
SELECT *, lines[1] AS header,
    CASE
        WHEN NOT present THEN 'missing'
        WHEN len(lines) = 0 THEN 'empty'
        WHEN NOT list_has_all(lines[1], usual_header) THEN 'missing_column'
        WHEN list_max([len(line) FOR line IN lines]) > len(lines[1]) THEN 'too_many_fields'
        WHEN len(lines) = 1 THEN 'header_only'
    END AS reason
FROM split
