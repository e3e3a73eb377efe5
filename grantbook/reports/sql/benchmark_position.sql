WITH communes AS (
    SELECT commune_code, scheme, left(commune_code, 2) AS department, avg(amount)::DOUBLE AS mean_amount
    FROM funding_ledger GROUP BY ALL
), departments AS (
    SELECT department, scheme, avg(median_amount::DECIMAL(28, 3))::DOUBLE AS department_median
    FROM ${department_benchmark} GROUP BY ALL
)
SELECT *, mean_amount / nullif(department_median, 0) AS ratio
FROM communes JOIN departments USING (department, scheme)
