WITH drawn AS (
    SELECT *, count(*) OVER (PARTITION BY fiscal_year, scheme) AS ids
    FROM (SELECT DISTINCT fiscal_year, beneficiary_id, scheme FROM ${identified_entries})
)
SELECT fiscal_year, a.scheme AS scheme_a, b.scheme AS scheme_b,
       count(*) AS shared, a.ids AS beneficiaries_a, b.ids AS beneficiaries_b,
       count(*) / (a.ids + b.ids - count(*)) AS jaccard
FROM drawn a JOIN drawn b USING (fiscal_year, beneficiary_id)
WHERE a.scheme < b.scheme
GROUP BY fiscal_year, a.scheme, b.scheme, a.ids, b.ids
