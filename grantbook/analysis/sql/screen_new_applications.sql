WITH applicants AS (
    SELECT DISTINCT application_no, beneficiary_id
    FROM ${tidy_applications}
    WHERE fiscal_year = 2024 AND application_no <> '' AND beneficiary_id <> ''
), history AS (
    SELECT beneficiary_id, count(*) AS projects, sum(amount) AS amount, count(DISTINCT commune_code) AS communes,
           list(DISTINCT scheme ORDER BY scheme) AS schemes, max(fiscal_year) AS last_funded_year
    FROM ${identified_entries}
    WHERE fiscal_year < 2024
    GROUP BY ALL
)
SELECT application_no, beneficiary_id,
       coalesce(projects, 0) AS prior_projects,
       coalesce(amount, 0)::DECIMAL(28, 2) AS prior_amount,
       coalesce(communes, 0) AS prior_communes,
       coalesce(schemes, []) AS prior_schemes,
       last_funded_year
FROM applicants LEFT JOIN history USING (beneficiary_id)
