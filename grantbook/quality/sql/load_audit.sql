WITH arrived AS (
    SELECT 'investment_' || file_year AS input_file, 'DGCL' AS source_feed FROM investment_grants
    UNION ALL SELECT 'green_fund_2023', 'FONDS_VERT' FROM green_fund_2023
    UNION ALL SELECT 'green_fund_2024', 'FONDS_VERT' FROM green_fund_2024
    UNION ALL SELECT 'agency', 'ADEME' FROM agency_aids
), loaded AS (
    SELECT CASE source_feed WHEN 'DGCL' THEN 'investment_' || file_year
                            WHEN 'FONDS_VERT' THEN 'green_fund_' || fiscal_year
                            ELSE 'agency' END AS input_file,
           count(*) AS kept, sum(amount) AS amount
    FROM ${recoded_rows} GROUP BY ALL
)
SELECT input_file, source_feed, rows_read,
       coalesce(kept, 0) AS rows_loaded,
       rows_read - rows_loaded AS rows_dropped,
       coalesce(amount, 0)::DECIMAL(28, 2) AS amount_loaded
FROM (SELECT *, count(*) AS rows_read FROM arrived GROUP BY ALL) LEFT JOIN loaded USING (input_file)
