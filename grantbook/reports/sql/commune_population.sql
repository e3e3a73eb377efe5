SELECT commune_code, population, size_band, region, rural, mountain, tourist
FROM ${load_finance_feed}
WHERE population > 0
QUALIFY row_number() OVER (
    PARTITION BY commune_code
    ORDER BY population DESC, size_band DESC NULLS LAST, region DESC NULLS LAST,
             rural DESC, mountain DESC, tourist DESC
) = 1
