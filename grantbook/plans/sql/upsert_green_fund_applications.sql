WITH standing AS (
    SELECT * FROM ${tidy_applications}
    WHERE application_no <> ''
    QUALIFY row_number() OVER (PARTITION BY application_no, fiscal_year
                               ORDER BY amount DESC NULLS LAST, published_code DESC, beneficiary_name DESC) = 1
)
SELECT application_no,
       min(fiscal_year) OVER (PARTITION BY application_no) AS first_year,
       fiscal_year AS last_year,
       published_code, beneficiary_name, amount,
       lag(amount) OVER (PARTITION BY application_no ORDER BY fiscal_year) AS previous_amount
FROM standing
QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY application_no)
