WITH listed AS (
    SELECT commune_code, bool_or(pvd + acv + va + ti + fs + cite_edu > 0) AS zoned
    FROM ${load_zoning_feed}
    WHERE commune_code <> '00000'
    GROUP BY ALL
)
SELECT commune_code, left(commune_code, 2) AS department, zoned,
       max(fiscal_year) AS last_funded_year,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS earlier_amount
FROM listed LEFT JOIN (FROM funding_ledger WHERE amount > 0) USING (commune_code)
GROUP BY ALL
HAVING last_funded_year IS NULL OR last_funded_year < (SELECT max(fiscal_year) - 2 FROM funding_ledger)
