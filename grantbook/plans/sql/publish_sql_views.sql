SELECT 'ledger' AS object_name, 'table' AS object_kind, count(*) AS row_count, count(DISTINCT commune_code) AS communes
FROM funding_ledger
UNION ALL SELECT 'zoning', 'table', count(*), count(DISTINCT commune_code) FROM ${load_zoning_feed}
UNION ALL SELECT 'finance', 'table', count(*), count(DISTINCT commune_code) FROM ${load_finance_feed}
UNION ALL SELECT 'income', 'table', count(*), count(DISTINCT commune_code) FROM ${load_income_feed}
UNION ALL SELECT 'commune_scheme_year', 'view', count(*), count(DISTINCT commune_code) FROM ${commune_scheme_year}
UNION ALL SELECT 'commune_summary', 'view', count(*), count(DISTINCT commune_code) FROM ${commune_summary}
UNION ALL SELECT 'department_benchmark', 'view', count(*), NULL FROM ${department_benchmark}
UNION ALL SELECT 'commune_population', 'view', count(*), count(DISTINCT commune_code) FROM ${commune_population}
UNION ALL SELECT 'commune_finance_indicators', 'view', count(*), count(DISTINCT commune_code)
          FROM ${commune_finance_indicators}
UNION ALL SELECT 'commune_context', 'view', count(*), count(DISTINCT commune_code) FROM ${commune_context}
