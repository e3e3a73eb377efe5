-- The entries that have a beneficiary, with their place in that beneficiary's list.
SELECT *,
       row_number() OVER (PARTITION BY beneficiary_name ORDER BY fiscal_year DESC, amount DESC, entry_id) AS place
FROM (
    SELECT * REPLACE (trim(beneficiary_name, ${spaces}) AS beneficiary_name,
                      trim(beneficiary_type, ${spaces}) AS beneficiary_type,
                      coalesce(amount, 0) AS amount)
    FROM funding_ledger
)
WHERE beneficiary_name <> ''
