SELECT department, scheme, fiscal_year,
       count(*) AS projects,
       count(DISTINCT commune_code) AS communes,
       coalesce(sum(l.amount), 0)::DECIMAL(28, 2) AS amount,
       median(l.amount::DECIMAL(28, 3))::DOUBLE AS median_amount
FROM (SELECT *, left(commune_code, 2) AS department FROM funding_ledger) l
GROUP BY CUBE (department, scheme, fiscal_year)
HAVING count(*) > 0
