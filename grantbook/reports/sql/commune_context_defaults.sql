SELECT row_number() OVER (ORDER BY amount DESC, commune_code) AS rank_no,
       * EXCLUDE (schemes, source_feeds),
       0 AS pvd, 0 AS acv, 0 AS va, 0 AS ti, 0 AS fs, 0 AS cite_edu,
       NULL::DOUBLE AS population, NULL::VARCHAR AS size_band, NULL::VARCHAR AS region,
       NULL::VARCHAR AS rural, NULL::VARCHAR AS mountain, NULL::VARCHAR AS tourist,
       NULL::DECIMAL(18, 2) AS savings, NULL::DECIMAL(18, 2) AS debt,
       NULL::DECIMAL(18, 2) AS equipment, NULL::DECIMAL(18, 2) AS revenue,
       NULL::DOUBLE AS median_income, NULL::DOUBLE AS households, NULL::DOUBLE AS gini,
       NULL::DOUBLE AS pension_share, NULL::DOUBLE AS benefit_share, NULL::DOUBLE AS activity_share
FROM ${commune_summary}
