SELECT row_number() OVER (ORDER BY fiscal_year, scheme)::INTEGER AS list_pos,
       scheme, fiscal_year,
       count(*) AS projects,
       round_even(coalesce(sum(amount), 0), 0)::BIGINT AS amount
FROM funding_ledger
GROUP BY scheme, fiscal_year
