SELECT count(*) AS projects,
       count(DISTINCT commune_code) AS communes,
       count(DISTINCT commune_code[1:2]) AS departments,
       sum(amount)::DECIMAL(28, 2) AS amount,
       min(fiscal_year) AS first_year,
       max(fiscal_year) AS last_year
FROM funding_ledger
