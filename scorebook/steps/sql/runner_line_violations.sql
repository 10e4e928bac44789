-- uses: described_lines
WITH runner_play AS (
    SELECT * FROM described_lines
)
SELECT column_name, rule_name, violations FROM (${check_value_limits}) WHERE table_name = 'runner_play'
