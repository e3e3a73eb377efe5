WITH own AS (
    SELECT commune_code, sum(amount) AS amount
    FROM funding_ledger
    WHERE fiscal_year = ${latest_finance_year}::SMALLINT
      AND trim(coalesce(beneficiary_type, ''), ${spaces}) IN ('', 'commune')
    GROUP BY ALL
)
SELECT commune_code,
       ${latest_finance_year}::SMALLINT AS fiscal_year,
       coalesce(amount, 0)::DECIMAL(28, 2) AS own_amount,
       CASE WHEN equipment > 0 THEN own_amount::DOUBLE / equipment::DOUBLE END AS equipment_cover,
       CASE WHEN revenue > 0 THEN own_amount::DOUBLE / revenue::DOUBLE END AS revenue_share,
       CASE WHEN savings > 0 THEN debt::DOUBLE / savings::DOUBLE END AS debt_years
FROM ${commune_finance_indicators} f LEFT JOIN own USING (commune_code)
