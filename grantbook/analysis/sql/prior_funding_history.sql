WITH cells AS ${commune_scheme_year}, history AS (
    SELECT now.commune_code, now.fiscal_year, now.scheme,
           coalesce(sum(past.projects), 0)::BIGINT AS prior_projects,
           coalesce(sum(past.amount), 0)::DECIMAL(28, 2) AS prior_amount,
           coalesce(sum(past.amount) FILTER (past.scheme <> now.scheme), 0)::DECIMAL(28, 2) AS prior_other_amount,
           coalesce(sum(past.amount) FILTER (past.fiscal_year >= now.fiscal_year - 3), 0)::DECIMAL(28, 2)
               AS recent_amount,
           max(past.fiscal_year) AS last_funded_year
    FROM cells now
    LEFT JOIN cells past ON past.commune_code = now.commune_code AND past.fiscal_year < now.fiscal_year
    GROUP BY ALL
)
SELECT entry_id, history.* FROM funding_ledger JOIN history USING (commune_code, fiscal_year, scheme)
