WITH counted AS (
    SELECT commune_code, beneficiary_name, 1 AS choice, count(*) AS uses
    FROM funding_ledger WHERE source_feed = 'DGCL' GROUP BY ALL
    UNION ALL
    SELECT commune_code, beneficiary_name, 2, count(*) FROM funding_ledger GROUP BY ALL
), named AS (
    SELECT commune_code, first(beneficiary_name ORDER BY choice, uses DESC, beneficiary_name) AS commune_name
    FROM counted
    WHERE beneficiary_name IS NOT NULL
    GROUP BY ALL
)
SELECT commune_code, commune_name, left(commune_code, 2) AS department,
       count(*) AS projects,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
       coalesce(sum(project_cost), 0)::DECIMAL(28, 2) AS project_cost,
       min(fiscal_year) AS first_year,
       max(fiscal_year) AS last_year,
       count(DISTINCT scheme) AS scheme_count,
       list(DISTINCT scheme ORDER BY scheme) AS schemes,
       list(DISTINCT source_feed ORDER BY source_feed) AS source_feeds
FROM funding_ledger LEFT JOIN named USING (commune_code)
GROUP BY ALL
