SELECT max(year) AS year
FROM (SELECT trim(exer, ${spaces}) AS year FROM commune_finance)
WHERE regexp_full_match(year, '[0-9]{4}')
