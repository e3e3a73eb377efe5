SELECT *, CASE WHEN project_cost > 0 THEN amount::DOUBLE / project_cost::DOUBLE END AS combined_rate
FROM (
    SELECT commune_code, beneficiary_id, project_key,
           list(DISTINCT scheme ORDER BY scheme) AS schemes,
           count(*) AS entries,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
           max(project_cost) AS project_cost
    FROM ${keyed_projects}
    GROUP BY ALL
)
WHERE len(schemes) > 1
