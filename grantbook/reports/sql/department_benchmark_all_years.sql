SELECT department, scheme,
       round_even(sum(amount), 0)::BIGINT AS amount,
       sum(communes)::BIGINT AS commune_years,
       round_even(coalesce(avg(median_amount::DECIMAL(28, 3)), 0)::DECIMAL(28, 6), 0)::BIGINT AS typical_amount
FROM ${department_benchmark}
GROUP BY ALL
