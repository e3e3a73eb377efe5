SELECT row_number() OVER (ORDER BY sum(e.amount) DESC, beneficiary_name) AS rank_no,
       beneficiary_name,
       coalesce(last(beneficiary_type ORDER BY place) FILTER (beneficiary_type <> ''), '') AS beneficiary_type,
       count(*) AS projects,
       round_even(sum(e.amount), 0)::BIGINT AS amount,
       min(fiscal_year) AS first_year,
       max(fiscal_year) AS last_year
FROM ${named_entries} e
GROUP BY beneficiary_name
