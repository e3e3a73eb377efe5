WITH ids AS (
    SELECT beneficiary_name, trim(e.beneficiary_id, ${spaces}) AS id, count(*) AS uses, sum(amount) AS money
    FROM ${named_entries} e
    WHERE id <> ''
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY beneficiary_name ORDER BY uses DESC, id) AS place FROM ids
)
SELECT beneficiary_name,
       arg_min(id, place) AS usual_id,
       count(*) AS id_count,
       sum(uses)::BIGINT AS projects,
       sum(money)::DECIMAL(28, 2) AS amount,
       (sum(money) FILTER (place > 1))::DECIMAL(28, 2) AS amount_elsewhere
FROM ranked
GROUP BY ALL
HAVING id_count > 1
