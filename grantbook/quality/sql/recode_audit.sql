SELECT rule_name, source_feed, commune_code AS old_code, new_code,
       count(*) AS rows_hit,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM ${recoded_rows}
WHERE rule_name IS NOT NULL
GROUP BY ALL
