SELECT commune_code, count(*) AS projects, sum(amount)::DECIMAL(28, 2) AS amount
FROM ${load_green_fund_feed}
GROUP BY ALL
