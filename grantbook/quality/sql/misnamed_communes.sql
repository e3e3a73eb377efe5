WITH listed AS (
    SELECT lpad(trim(insee_com, ${spaces}), 5, '0') AS commune_code,
           trim(lib_com, ${spaces}) AS name,
           trim(regexp_replace(lower(strip_accents(lib_com)), '[^a-z0-9]+', ' ', 'g')) AS words
    FROM commune_zoning
    WHERE words <> ''
)
SELECT commune_code, commune_name, min(name) AS official_name
FROM ${commune_summary} s JOIN listed USING (commune_code)
GROUP BY ALL
HAVING NOT bool_or(contains(' ' || regexp_replace(lower(strip_accents(commune_name)), '[^a-z0-9]+', ' ', 'g') || ' ',
                            ' ' || words || ' '))
