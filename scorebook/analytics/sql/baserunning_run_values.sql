-- uses: runner_play, at_bat_states, run_expectancy
WITH numbers (base, number) AS (
    VALUES ('1B', 1), ('2B', 2), ('3B', 3), ('HM', 4), ('4B', 4)
), worths AS (
    SELECT outs, list_position([1, 2, 4, 0], bases) AS number, mean_runs + if(bases = 0, 1, 0) AS worth
    FROM run_expectancy
    UNION ALL SELECT outs - 1, 0, mean_runs FROM run_expectancy WHERE bases = 0
    UNION ALL SELECT 2, 0, 0
), tries AS (
    SELECT runnerid, is_out, outs, if(is_out, 0, finish.number) AS outcome,
        coalesce(regexp_matches(lower(movementreason), '(?s)stolen.base|caught.stealing'), false) AS is_steal,
        origin.number + if(is_steal, 0, list_position(['Single', 'Double'], eventtype)) AS routine
    FROM runner_play
    JOIN at_bat_states USING (gamepk, atbatindex)
    JOIN numbers AS origin ON origin.base = startbase
    JOIN numbers AS finish ON finish.base = endbase
    WHERE origin.number < 4 AND is_out IS NOT NULL AND (is_steal OR finish.number > routine)
)
SELECT runnerid, count(*) AS tries, count(*) FILTER (is_out) AS put_out,
    coalesce(sum(got.worth - had.worth) FILTER (is_steal), 0) AS steal_runs,
    coalesce(sum(got.worth - had.worth) FILTER (NOT is_steal), 0) AS advance_runs
FROM tries
JOIN worths AS got ON got.outs = tries.outs AND got.number = outcome
JOIN worths AS had ON had.outs = tries.outs AND had.number = routine
GROUP BY runnerid
