WITH matched AS (
    SELECT application_no, commune_code,
           repeat('0', 5 - length(commune_code)) || commune_code AS padded,
           CASE WHEN fiscal_year IS NULL THEN NULL
                WHEN NOT is_in_region THEN 'outside_region'
                WHEN left(padded, 2) NOT IN ${departments_in_scope} THEN 'out_of_scope'
                WHEN published_code IN ('', 'NULL', 'nan', '0') THEN 'rescued'
                WHEN repeat('0', 5 - length(published_code)) || published_code = padded THEN 'confirmed'
                ELSE 'moved' END AS effect
    FROM ${merge_override_layers} o LEFT JOIN ${tidy_applications} a USING (application_no)
)
SELECT application_no, commune_code,
       count(effect) AS rows_matched,
       count(*) FILTER (effect = 'outside_region') AS rows_outside_region,
       count(*) FILTER (effect = 'out_of_scope') AS rows_out_of_scope,
       count(*) FILTER (effect = 'rescued') AS rows_rescued,
       count(*) FILTER (effect = 'confirmed') AS rows_confirmed,
       count(*) FILTER (effect = 'moved') AS rows_moved
FROM matched
GROUP BY ALL
