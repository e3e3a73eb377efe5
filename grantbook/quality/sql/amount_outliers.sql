WITH grants AS (
    SELECT *, ln(amount::DOUBLE) AS size FROM funding_ledger WHERE amount > 0
), fences AS (
    SELECT scheme, fiscal_year, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM (SELECT scheme, fiscal_year, quantile_cont(size, 0.25) AS q1, quantile_cont(size, 0.75) AS q3
          FROM grants GROUP BY ALL)
)
SELECT entry_id, commune_code, scheme, fiscal_year, amount,
       if(size < low, 'low', 'high') AS side, exp(low) AS low_fence, exp(high) AS high_fence
FROM grants JOIN fences USING (scheme, fiscal_year)
WHERE size < low OR size > high
