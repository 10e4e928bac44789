-- The rules on single values of the three tables.
SELECT table_name, unnest(string_split(column_names, ' ')) AS column_name, rule_name, max_length
FROM (VALUES
    ('game', 'required', NULL, 'gamepk gamedate officialdate sportid gametype codedgamestate detailedstate'),
    ('game', 'required', NULL, 'awayteamid awayteamname hometeamid hometeamname venueid venuename scheduledinnings'),
    ('game', 'max_length', 1, 'gametype'),
    ('game', 'max_length', 10, 'codedgamestate'),
    ('game', 'max_length', 50, 'detailedstate'),
    ('game', 'max_length', 100, 'awayteamname hometeamname venuename'),
    ('linescore', 'required', NULL, 'gamepk inning half battingteamid battingteam_score battingteam_score_diff'),
    ('runner_play', 'required', NULL, 'gamepk atbatindex playindex runnerid runnerfullname startbase endbase'),
    ('runner_play', 'required', NULL, 'reachedbase eventtype is_risp is_firsttothird is_secondtohome'),
    ('runner_play', 'max_length', 2, 'startbase endbase reachedbase'),
    ('runner_play', 'max_length', 50, 'eventtype movementreason'),
    ('runner_play', 'max_length', 100, 'runnerfullname'),
    ('runner_play', 'uuid', NULL, 'playid')
) AS rules (table_name, rule_name, max_length, column_names)
