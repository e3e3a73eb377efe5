SELECT 'zoning' AS feed, count(*) AS rows_loaded, count(*) AS covered FROM ${load_zoning_feed}
UNION ALL
SELECT 'finance', count(*), count(DISTINCT commune_code) FILTER (population > 0) FROM ${load_finance_feed}
UNION ALL
SELECT 'income', count(*), count(median_income) FROM ${load_income_feed}
