WITH names AS (
    SELECT trim(e.beneficiary_id, ${spaces}) AS id, beneficiary_name, count(*) AS uses, sum(amount) AS money
    FROM ${named_entries} e
    WHERE id <> ''
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY uses DESC, beneficiary_name) AS place FROM names
)
SELECT id AS beneficiary_id,
       arg_min(beneficiary_name, place) AS usual_name,
       count(*) AS name_count,
       sum(uses)::BIGINT AS projects,
       sum(money)::DECIMAL(28, 2) AS amount,
       (sum(money) FILTER (place > 1))::DECIMAL(28, 2) AS amount_elsewhere
FROM ranked
GROUP BY ALL
HAVING name_count > 1
