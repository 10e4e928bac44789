-- The rows of the three tables when built from the raw rows that arrived within two days.
WITH in_time AS (
    SELECT kind, snapshot, gamepk
    FROM deliveries
    WHERE regexp_full_match(snapshot, '\d{4}-\d\d-\d\d') AND epoch(arrived_at) < epoch(try_cast(snapshot AS DATE) + 2)
), punctual_games AS (
    SELECT * FROM raw_games SEMI JOIN (FROM in_time WHERE kind = 'games') USING (snapshot, gamepk)
), punctual_linescores AS (
    SELECT * FROM raw_linescores SEMI JOIN (FROM in_time WHERE kind = 'linescores') USING (snapshot, gamepk)
), punctual_runners AS (
    SELECT * FROM raw_runners SEMI JOIN (FROM in_time WHERE kind = 'runners') USING (snapshot, gamepk)
)
SELECT * FROM (
    WITH raw_games AS (
        FROM punctual_games
    ), raw_linescores AS (
        FROM punctual_linescores
    ), raw_runners AS (
        FROM punctual_runners
    )
    SELECT * FROM (${table_rows})
)
