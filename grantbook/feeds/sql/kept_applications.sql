-- The green-fund rows that enter the ledger, with their corrected and padded commune code.
SELECT *
FROM (
    SELECT a.*, coalesce(o.commune_code, published_code) AS code, repeat('0', 5 - length(code)) || code AS padded
    FROM ${tidy_applications} a
    LEFT JOIN ${merge_override_layers} o USING (application_no)
)
WHERE is_in_region AND amount > 0 AND left(padded, 2) IN ${departments_in_scope}
