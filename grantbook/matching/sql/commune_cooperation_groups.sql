WITH RECURSIVE communes AS ${commune_summary}, members AS (
    SELECT DISTINCT beneficiary_id, commune_code
    FROM ${identified_entries}
    WHERE trim(beneficiary_type, ${spaces}) = 'epci'
), links AS (
    SELECT DISTINCT a.commune_code AS one, b.commune_code AS other FROM members a JOIN members b USING (beneficiary_id)
), reach(commune_code, reached) AS (
    SELECT commune_code, commune_code FROM communes
    UNION
    SELECT commune_code, other FROM reach JOIN links ON reached = one
)
SELECT commune_code, group_code,
       count(*) OVER (PARTITION BY group_code) AS group_communes,
       (sum(amount) OVER (PARTITION BY group_code))::DECIMAL(28, 2) AS group_amount
FROM (SELECT commune_code, min(reached) AS group_code FROM reach GROUP BY ALL) JOIN communes USING (commune_code)
