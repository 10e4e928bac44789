-- Steals with a known outcome, under either kind of reason.
-- uses: runner_play
SELECT *
FROM runner_play
WHERE is_out IS NOT NULL AND regexp_matches(lower(movementreason), '(?s)stolen.base|caught.stealing')
