-- Every play with the kinds of base running that the reports count. An extra base is one more than the hit gave.
-- uses: runner_play
WITH advances AS (
    SELECT *,
        list_position(['1B', '2B', '3B', 'HM'], reachedbase) - list_position(['1B', '2B', '3B', 'HM'], startbase)
            AS bases_gained,
        regexp_matches(lower(movementreason), '(?s)stolen.base') AS has_steal_reason
    FROM runner_play
)
SELECT *,
    is_firsttothird OR is_secondtohome AS is_aggressive,
    has_steal_reason AND NOT is_out AS is_steal,
    has_steal_reason AND is_out AS is_failed_steal,
    eventtype = 'Single' AND bases_gained > 1 AS is_extra_on_single,
    eventtype = 'Double' AND bases_gained > 2 AS is_extra_on_double
FROM advances
