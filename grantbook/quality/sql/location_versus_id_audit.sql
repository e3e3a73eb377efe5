SELECT source_feed, commune_code, beneficiary_id[3:4] || beneficiary_id[6:8] AS implied_code,
       count(*) AS projects,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM ${build_ledger}
WHERE beneficiary_id LIKE '21_______%' AND implied_code <> commune_code
GROUP BY ALL
