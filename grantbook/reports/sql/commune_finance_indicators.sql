SELECT commune_code,
       max(account_value) FILTER (contains(account_label, 'pargne brute')) AS savings,
       max(account_value) FILTER (contains(account_label, 'ncours de dette')) AS debt,
       max(account_value) FILTER (contains(account_label, 'quipement brut')) AS equipment,
       max(account_value) FILTER (contains(account_label, 'ecettes de fonctionnement')) AS revenue
FROM ${load_finance_feed}
GROUP BY ALL
