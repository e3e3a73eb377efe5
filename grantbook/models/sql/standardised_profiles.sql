WITH greatest_values AS (
    SELECT commune_code, max(COLUMNS(* EXCLUDE (commune_code, activity_share))) FROM ${load_income_feed} GROUP BY ALL
), complete AS (
    SELECT * REPLACE (ln(households) AS households) FROM greatest_values WHERE COLUMNS(* EXCLUDE (commune_code)) > 0
)
SELECT commune_code,
       coalesce((COLUMNS(* EXCLUDE (commune_code)) - avg(COLUMNS(* EXCLUDE (commune_code))) OVER ())
                / nullif(stddev_pop(COLUMNS(* EXCLUDE (commune_code))) OVER (), 0), 0)
FROM complete
