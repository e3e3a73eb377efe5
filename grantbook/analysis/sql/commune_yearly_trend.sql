WITH years AS (
    SELECT unnest(generate_series(min(fiscal_year), max(fiscal_year)))::SMALLINT AS fiscal_year FROM funding_ledger
), filled AS (
    SELECT commune_code, fiscal_year, count(entry_id) AS projects, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM (SELECT DISTINCT commune_code FROM funding_ledger) CROSS JOIN years
    LEFT JOIN funding_ledger USING (commune_code, fiscal_year)
    GROUP BY ALL
), runs AS (
    SELECT *, count(*) FILTER (projects = 0) OVER (PARTITION BY commune_code ORDER BY fiscal_year) AS gaps FROM filled
)
SELECT commune_code, fiscal_year, projects, amount,
       (amount - lag(amount) OVER so_far)::DECIMAL(28, 2) AS amount_change,
       (sum(amount) OVER so_far)::DECIMAL(28, 2) AS running_amount,
       (count(*) FILTER (projects > 0) OVER (PARTITION BY commune_code, gaps ORDER BY fiscal_year))::INTEGER
           AS funded_run
FROM runs
WINDOW so_far AS (PARTITION BY commune_code ORDER BY fiscal_year)
