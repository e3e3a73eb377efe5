SELECT *,
       CASE WHEN sum(amount) OVER place > 0 THEN amount::DOUBLE / (sum(amount) OVER place)::DOUBLE END AS amount_share
FROM (
    SELECT left(commune_code, 2) AS department, fiscal_year,
           CASE WHEN title LIKE '[%]%' THEN title[2:strpos(title, ']') - 1] ELSE '' END AS measure_name,
           count(*) AS projects,
           count(DISTINCT commune_code) AS communes,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM funding_ledger
    WHERE source_feed = 'FONDS_VERT'
    GROUP BY ALL
)
WINDOW place AS (PARTITION BY department, fiscal_year)
