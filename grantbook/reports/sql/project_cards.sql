-- Every entry as a display card, with its place in its commune's list.
SELECT entry_id, commune_code,
       row_number() OVER (PARTITION BY commune_code
                          ORDER BY fiscal_year DESC, l.amount DESC NULLS LAST, entry_id)::INTEGER AS list_pos,
       fiscal_year, scheme,
       coalesce(title, '') AS title,
       round_even(coalesce(project_cost, 0), 0)::BIGINT AS project_cost,
       round_even(coalesce(l.amount, 0), 0)::BIGINT AS amount,
       round_even(if(isfinite(rate), rate, 0)::VARCHAR::DECIMAL(36, 20), 4)::DOUBLE AS rate,
       nullif(nullif(trim(beneficiary_type, ${spaces}), ''), 'commune') AS type_badge,
       if(source_feed IN ('FONDS_VERT', 'ADEME'), nullif(trim(beneficiary_name, ${spaces}), ''), NULL)
           AS beneficiary_name
FROM funding_ledger l
