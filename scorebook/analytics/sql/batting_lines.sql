-- uses: last_legs, game
WITH regular AS (
    SELECT raw_runners.*, count(*) FILTER (rbi) OVER (PARTITION BY gamepk, atbatindex) AS batted_in
    FROM raw_runners
    WHERE src_seq IN (SELECT src_seq FROM last_legs) AND gamepk IN (SELECT gamepk FROM game WHERE gametype = 'R')
), appearances AS (
    SELECT runnerid, batted_in, coalesce(eventtype, '') AS code,
        coalesce(list_position(['single', 'double', 'triple', 'home_run'], eventtype), 0) AS bases
    FROM regular
    WHERE coalesce(originbase, '') = ''
    QUALIFY row_number() OVER (PARTITION BY gamepk, atbatindex ORDER BY playindex DESC, src_seq DESC) = 1
)
SELECT runnerid,
    count(*) AS plate_appearances,
    count(*) FILTER (code NOT IN ('walk', 'hit_by_pitch', 'sac_fly')) AS at_bats,
    count(*) FILTER (bases > 0) AS hits,
    sum(bases)::BIGINT AS total_bases,
    count(*) FILTER (code = 'home_run') AS home_runs,
    count(*) FILTER (code = 'walk') AS walks,
    count(*) FILTER (code = 'strikeout') AS strikeouts,
    sum(batted_in)::BIGINT AS runs_batted_in,
    hits / nullif(at_bats, 0) AS batting_average,
    count(*) FILTER (bases > 0 OR code IN ('walk', 'hit_by_pitch')) / plate_appearances AS on_base_rate,
    total_bases / nullif(at_bats, 0) AS slugging
FROM appearances
GROUP BY runnerid
