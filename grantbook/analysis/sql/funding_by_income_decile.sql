SELECT decile,
       count(*) AS communes,
       min(median_income) AS lowest_income,
       max(median_income) AS highest_income,
       sum(r.population) AS population,
       sum(r.amount)::DECIMAL(28, 2) AS amount,
       sum(r.amount)::DOUBLE / sum(r.population) AS amount_per_inhabitant
FROM (
    SELECT *, (10 * (row_number() OVER (ORDER BY median_income, commune_code) - 1) // count(*) OVER () + 1)::INTEGER
                  AS decile
    FROM ${inhabited_communes} c JOIN ${median_incomes} i USING (commune_code)
) r
GROUP BY ALL
