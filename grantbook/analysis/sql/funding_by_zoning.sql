WITH zoning AS ${load_zoning_feed}, members AS (
    SELECT commune_code, zoning_flag, max(flag) = 1 AS is_member
    FROM (UNPIVOT zoning ON pvd, acv, va, ti, fs, cite_edu INTO NAME zoning_flag VALUE flag)
    GROUP BY ALL
)
SELECT zoning_flag, is_member,
       count(*) AS communes,
       count(*) FILTER (projects > 0) AS funded_communes,
       sum(c.population) AS population,
       sum(c.amount)::DECIMAL(28, 2) AS amount,
       sum(c.amount)::DOUBLE / sum(c.population) AS amount_per_inhabitant
FROM members JOIN ${inhabited_communes} c USING (commune_code)
GROUP BY ALL
