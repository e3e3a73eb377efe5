SELECT commune_code, max(median_income) AS median_income
FROM ${load_income_feed}
WHERE median_income > 0
GROUP BY ALL
