SELECT beneficiary_name,
       row_number() OVER (PARTITION BY beneficiary_name
                          ORDER BY round_even(sum(e.amount), 0) DESC, min(place))::INTEGER AS list_pos,
       commune_code,
       count(*) AS projects,
       round_even(sum(e.amount), 0)::BIGINT AS amount
FROM ${named_entries} e
GROUP BY beneficiary_name, commune_code
