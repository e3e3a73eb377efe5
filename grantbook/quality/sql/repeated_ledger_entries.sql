SELECT first_entry_id, last_entry_id, copies, source_feed, commune_code, fiscal_year,
       (coalesce(amount, 0)::DECIMAL(28, 2) * (copies - 1))::DECIMAL(28, 2) AS surplus_amount
FROM (
    SELECT * EXCLUDE (entry_id), min(entry_id) AS first_entry_id, max(entry_id) AS last_entry_id, count(*) AS copies
    FROM funding_ledger GROUP BY ALL
)
WHERE copies > 1
