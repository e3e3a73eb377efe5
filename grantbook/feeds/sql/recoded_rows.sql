-- The kept rows of all feeds, each with the rule that repairs its commune code and the resulting code.
SELECT *,
       CASE WHEN commune_code = '84000' THEN 'exact'
            WHEN commune_code >= '13201' AND commune_code <= '13216' THEN 'range'
            WHEN (source_feed, commune_code) = ('ADEME', '13005') AND contains(lower(beneficiary_name), 'marseille')
                THEN 'conditional' END AS rule_name,
       CASE WHEN rule_name IS NULL THEN commune_code WHEN rule_name = 'exact' THEN '84007' ELSE '13055' END AS new_code
FROM (
    FROM ${investment_rows}
    UNION ALL BY NAME FROM ${load_green_fund_feed}
    UNION ALL BY NAME FROM ${load_agency_feed}
)
