SELECT commune_code, scheme,
       coalesce(sum(amount) FILTER (fiscal_year = 2018), 0)::DECIMAL(28, 2) AS y2018,
       coalesce(sum(amount) FILTER (fiscal_year = 2019), 0)::DECIMAL(28, 2) AS y2019,
       coalesce(sum(amount) FILTER (fiscal_year = 2020), 0)::DECIMAL(28, 2) AS y2020,
       coalesce(sum(amount) FILTER (fiscal_year = 2021), 0)::DECIMAL(28, 2) AS y2021,
       coalesce(sum(amount) FILTER (fiscal_year = 2022), 0)::DECIMAL(28, 2) AS y2022,
       coalesce(sum(amount) FILTER (fiscal_year = 2023), 0)::DECIMAL(28, 2) AS y2023,
       coalesce(sum(amount) FILTER (fiscal_year = 2024), 0)::DECIMAL(28, 2) AS y2024,
       coalesce(sum(amount) FILTER (fiscal_year = 2025), 0)::DECIMAL(28, 2) AS y2025,
       coalesce(sum(amount) FILTER (fiscal_year = 2026), 0)::DECIMAL(28, 2) AS y2026,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS all_years
FROM funding_ledger
GROUP BY ALL
