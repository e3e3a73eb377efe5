SELECT left(commune_code, 2) AS department, scheme, fiscal_year,
       count(DISTINCT commune_code) AS communes,
       count(*) AS projects,
       coalesce(sum(l.amount), 0)::DECIMAL(28, 2) AS amount,
       median(l.amount::DECIMAL(28, 3))::DOUBLE AS median_amount,
       avg(l.amount)::DOUBLE AS mean_amount
FROM funding_ledger l
GROUP BY ALL
