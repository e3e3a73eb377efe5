WITH requests(request_no, wanted, wanted_department) AS (
    VALUES (1, '1300', NULL), (2, 'sainte-erv', NULL), (3, 'saint', '04'), (4, 'val', '13')
)
SELECT request_no, rank_no, commune_code, commune_name, department, amount, population, median_income, zonings
FROM ${commune_cards} c, requests
WHERE department = coalesce(wanted_department, department)
  AND (starts_with(lower(commune_code), wanted) OR contains(lower(strip_accents(commune_name)), wanted))
