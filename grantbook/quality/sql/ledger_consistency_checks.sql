WITH verdicts AS (
    SELECT entry_id, source_feed,
           amount IS NULL AS missing_amount,
           amount <= 0 AS non_positive_amount,
           amount > project_cost AS amount_above_cost,
           NOT isnan(rate) AND (rate < 0 OR rate > 1) AS rate_out_of_range,
           NOT isnan(rate) AND project_cost > 0 AND abs(rate - amount::DOUBLE / project_cost::DOUBLE) > 0.01
               AS rate_mismatch,
           beneficiary_department <> left(commune_code, 2) AS department_mismatch,
           trim(coalesce(beneficiary_name, ''), ${spaces}) = '' AS missing_name
    FROM funding_ledger
)
SELECT entry_id, rule_name, source_feed
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (entry_id, source_feed)) INTO NAME rule_name VALUE is_broken)
WHERE is_broken
