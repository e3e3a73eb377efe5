SELECT application_no,
       min(fiscal_year) AS first_year,
       max(fiscal_year) AS last_year,
       (sum(amount) FILTER (fiscal_year = 2024))::DECIMAL(28, 2) AS latest_amount,
       (sum(amount) FILTER (fiscal_year = 2023))::DECIMAL(28, 2) AS superseded_amount
FROM ${kept_applications}
WHERE application_no <> ''
GROUP BY ALL
HAVING count(DISTINCT fiscal_year) = 2
