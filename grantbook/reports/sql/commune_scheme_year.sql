SELECT commune_code, scheme, fiscal_year,
       count(*) AS projects,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
       coalesce(sum(project_cost), 0)::DECIMAL(28, 2) AS project_cost,
       avg(rate) FILTER (NOT isnan(rate)) AS mean_rate
FROM funding_ledger
GROUP BY ALL
