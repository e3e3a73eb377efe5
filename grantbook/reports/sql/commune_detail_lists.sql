SELECT commune_code,
       list(struct_pack(scheme, fiscal_year, projects, amount := round_even(amount, 0)::BIGINT)
            ORDER BY fiscal_year, scheme) AS detail
FROM ${commune_scheme_year}
GROUP BY ALL
