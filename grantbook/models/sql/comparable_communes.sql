WITH profiles AS (
    SELECT p.*, s.amount FROM ${standardised_profiles} p LEFT JOIN ${commune_summary} s USING (commune_code)
), pairs AS (
    SELECT a.commune_code, b.commune_code AS peer_code,
           sqrt((a.households - b.households) ^ 2 + (a.median_income - b.median_income) ^ 2 + (a.gini - b.gini) ^ 2
                + (a.pension_share - b.pension_share) ^ 2 + (a.benefit_share - b.benefit_share) ^ 2) AS distance,
           a.amount, coalesce(b.amount, 0) AS peer_amount
    FROM profiles a, profiles b
    WHERE a.amount IS NOT NULL AND a.commune_code <> b.commune_code
)
SELECT commune_code, place::INTEGER AS list_pos, peer_code, distance, amount, peer_amount
FROM (SELECT *, row_number() OVER (PARTITION BY commune_code ORDER BY distance, peer_code) AS place FROM pairs)
WHERE place <= 5
