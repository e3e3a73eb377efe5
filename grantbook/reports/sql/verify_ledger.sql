SELECT coalesce(l.source_feed, 'TOTAL') AS source_feed,
       l.source_feed IS NULL AS is_total,
       row_number() OVER (ORDER BY l.source_feed IS NULL, coalesce(sum(amount), 0) DESC, l.source_feed)::INTEGER
           AS rank_no,
       count(*) AS projects,
       coalesce(sum(amount), 0)::DOUBLE / 1000000 AS amount_millions,
       count(DISTINCT commune_code) AS communes,
       count(DISTINCT commune_code[1:2]) AS departments
FROM funding_ledger l
GROUP BY ROLLUP (l.source_feed)
