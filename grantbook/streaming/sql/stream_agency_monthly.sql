SELECT coalesce(strftime(agreed_on, '%Y-%m'), 'unknown') AS agreement_month,
       count(*) AS awards,
       sum(a.amount)::DECIMAL(28, 2) AS amount,
       max(a.amount) AS largest_amount
FROM (SELECT DISTINCT agreed_on, amount, coalesce(COLUMNS(* EXCLUDE (agreed_on, amount)), '') FROM ${positive_awards}) a
GROUP BY ALL
