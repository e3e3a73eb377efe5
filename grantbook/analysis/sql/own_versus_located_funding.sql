SELECT commune_code,
       coalesce(sum(amount) FILTER (kind IN ('', 'commune')), 0)::DECIMAL(28, 2) AS own_amount,
       coalesce(sum(amount) FILTER (kind = 'epci'), 0)::DECIMAL(28, 2) AS epci_amount,
       coalesce(sum(amount) FILTER (kind = 'departement'), 0)::DECIMAL(28, 2) AS department_amount,
       coalesce(sum(amount) FILTER (kind = 'region'), 0)::DECIMAL(28, 2) AS region_amount,
       coalesce(sum(amount) FILTER (kind NOT IN ('', 'commune', 'epci', 'departement', 'region')), 0)::DECIMAL(28, 2)
           AS other_amount,
       CASE WHEN sum(amount) > 0 THEN own_amount::DOUBLE / sum(amount)::DOUBLE END AS own_share
FROM (SELECT *, trim(coalesce(beneficiary_type, ''), ${spaces}) AS kind FROM funding_ledger)
GROUP BY commune_code
