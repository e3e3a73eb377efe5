-- The agency's rows with a positive amount, trimmed, with that amount and the date of agreement.
SELECT *,
       TRY_CAST(montant AS DECIMAL(18, 2)) AS amount,
       CASE WHEN regexp_matches(date_convention, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(left(date_convention, 10) AS DATE) END AS agreed_on
FROM (SELECT trim(COLUMNS(*), ${spaces}) FROM agency_aids)
WHERE regexp_full_match(montant, '-?[0-9]{1,15}(\.[0-9]+)?') AND amount > 0
