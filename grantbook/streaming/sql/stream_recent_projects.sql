SELECT commune_code,
       row_number() OVER (PARTITION BY commune_code
                          ORDER BY fiscal_year DESC, amount DESC NULLS LAST, entry_id)::INTEGER AS list_pos,
       entry_id, fiscal_year, scheme, amount
FROM funding_ledger
QUALIFY list_pos <= 50
