SELECT beneficiary_id, fiscal_year,
       list(DISTINCT source_feed ORDER BY source_feed) AS source_feeds,
       count(*) AS projects,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM ${identified_entries}
GROUP BY ALL
HAVING count(DISTINCT source_feed) > 1
