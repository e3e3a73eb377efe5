WITH funding_ledger AS ${build_ledger}
SELECT * FROM ${commune_cards}
