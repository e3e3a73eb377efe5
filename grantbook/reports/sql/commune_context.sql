SELECT * EXCLUDE (schemes, source_feeds)
FROM ${commune_summary} s
LEFT JOIN ${load_zoning_feed} z USING (commune_code)
LEFT JOIN ${commune_population} p USING (commune_code)
LEFT JOIN ${commune_finance_indicators} f USING (commune_code)
LEFT JOIN ${load_income_feed} i USING (commune_code)
