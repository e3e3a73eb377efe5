SELECT beneficiary_name, place::INTEGER AS list_pos, fiscal_year, scheme,
       trim(coalesce(title, ''), ${spaces}) AS title,
       round_even(amount, 0)::BIGINT AS amount,
       commune_code
FROM ${named_entries}
WHERE place <= 30
