-- The rows of all six reports, each with its place.
-- uses: top_teams_by_wins, stolen_base_leaders, extra_base_leaders
-- uses: largest_comeback, comeback_win_leaders, aggressive_runners
WITH headlines (report, subject_id, subject_name, amount, merit) AS (
    SELECT 'top_teams_by_wins', *, [wins::DOUBLE] FROM top_teams_by_wins
    UNION ALL SELECT 'stolen_base_leaders', *, [stolen_bases] FROM stolen_base_leaders
    UNION ALL SELECT 'extra_base_leaders', *, [extra_bases_taken] FROM extra_base_leaders
    UNION ALL SELECT 'largest_comeback', team_id, team_name, max_deficit, [-max_deficit] FROM largest_comeback
    UNION ALL SELECT 'comeback_win_leaders', *, [come_from_behind_wins] FROM comeback_win_leaders
    UNION ALL SELECT 'aggressive_runners', runnerid, runnerfullname, aggressive_run_percentage,
        [aggressive_run_percentage, coalesce(stolen_base_success_rate, 'infinity'),
         extra_bases_on_singles_percentage, extra_bases_on_doubles_percentage]
    FROM aggressive_runners
)
SELECT report,
    row_number() OVER (PARTITION BY report ORDER BY merit DESC, subject_id NULLS LAST, subject_name NULLS LAST)::INT
        AS place,
    subject_id, subject_name, amount::DOUBLE AS amount
FROM headlines
