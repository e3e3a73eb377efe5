WITH totals AS (
    SELECT scheme, sum(amount) AS x FROM ${named_entries} GROUP BY scheme, beneficiary_name HAVING x > 0
), ranked AS (
    SELECT *,
           row_number() OVER ascending AS i,
           sum(x) OVER ascending AS up_to_here,
           count(*) OVER (PARTITION BY scheme) AS n,
           sum(x) OVER (PARTITION BY scheme) AS s
    FROM totals
    WINDOW ascending AS (PARTITION BY scheme ORDER BY x ROWS UNBOUNDED PRECEDING)
)
SELECT scheme, n AS beneficiaries, s::DECIMAL(28, 2) AS amount,
       sum((2 * i - n - 1) * x)::DOUBLE / (n * s::DOUBLE) AS gini,
       (sum(x) FILTER (i > n - 10))::DOUBLE / s::DOUBLE AS top_ten_share,
       count(*) FILTER (2 * (s - up_to_here) < s) AS half_count
FROM ranked
GROUP BY scheme, n, s
