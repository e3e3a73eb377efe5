WITH stored AS (
    SELECT * EXCLUDE (entry_id) FROM funding_ledger
), latest AS (
    SELECT max(file_year) AS year FROM investment_grants
), republished AS (
    SELECT * EXCLUDE (file_year, rule_name, new_code) REPLACE (new_code AS commune_code)
    FROM ${recoded_rows}
    WHERE file_year = (FROM latest)
), fates AS (
    SELECT source_feed, fiscal_year, amount,
           if(source_feed = 'DGCL' AND fiscal_year = (FROM latest), 'removed', 'kept') AS fate
    FROM stored
    UNION ALL
    SELECT source_feed, fiscal_year, amount, 'added'
    FROM republished r
    WHERE fiscal_year = (FROM latest) OR NOT EXISTS (SELECT 1 FROM stored s WHERE s IS NOT DISTINCT FROM r)
)
SELECT source_feed, fiscal_year,
       count(*) FILTER (fate <> 'added') AS entries_before,
       count(*) FILTER (fate = 'removed') AS entries_removed,
       count(*) FILTER (fate = 'added') AS entries_added,
       count(*) FILTER (fate <> 'removed') AS entries_after,
       coalesce(sum(amount) FILTER (fate <> 'removed'), 0)::DECIMAL(28, 2) AS amount_after
FROM fates
GROUP BY ALL
