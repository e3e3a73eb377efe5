WITH overrides AS (
    SELECT application_no, commune_code AS new_override,
           if(layer = max(layer) OVER (), superseded_code, commune_code) AS old_override
    FROM ${merge_override_layers}
), padded AS (
    SELECT *, [repeat('0', 5 - length(code)) || code
               FOR code IN [coalesce(old_override, published_code), new_override]] AS codes
    FROM ${tidy_applications} a JOIN overrides USING (application_no)
    WHERE is_in_region AND amount > 0
), outcomes AS (
    SELECT *,
           if(left(codes[1], 2) IN ${departments_in_scope}, codes[1], NULL) AS old_code,
           if(left(codes[2], 2) IN ${departments_in_scope}, codes[2], NULL) AS new_code
    FROM padded
)
SELECT application_no, fiscal_year,
       CASE WHEN old_code IS NULL THEN 'insert' WHEN new_code IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       old_code, new_code, amount
FROM outcomes
WHERE old_code IS DISTINCT FROM new_code
