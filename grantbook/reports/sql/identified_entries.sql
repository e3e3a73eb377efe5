SELECT *
FROM (SELECT * REPLACE (trim(beneficiary_id, ${spaces}) AS beneficiary_id) FROM funding_ledger)
WHERE beneficiary_id <> ''
