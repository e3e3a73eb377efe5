SELECT result_set, record_count, item_count, coalesce(amount, 0)::DECIMAL(28, 2) AS amount
FROM (
    SELECT 'GLOBAL_STATS' AS result_set, count(*) AS record_count, count(*) AS item_count,
           sum(amount)::DECIMAL(28, 2) AS amount
    FROM ${global_stats}
    UNION ALL
    SELECT 'COMMUNES', count(*), count(*), sum(amount)::BIGINT FROM ${commune_cards}
    UNION ALL
    SELECT 'DETAIL', count(DISTINCT commune_code), count(*), sum(round_even(amount, 0))::BIGINT
    FROM ${commune_scheme_year}
    UNION ALL
    SELECT 'PROJETS', count(DISTINCT commune_code), count(*), sum(amount)::BIGINT FROM ${commune_recent_projects}
    UNION ALL
    SELECT 'BENCHMARK', count(DISTINCT department), count(*), sum(amount)::BIGINT
    FROM ${department_benchmark_all_years}
    UNION ALL
    SELECT 'DISP_STATS', count(*), count(*), sum(amount)::BIGINT FROM ${scheme_year_totals}
    UNION ALL
    SELECT 'PORTEURS', count(DISTINCT beneficiary_name), count(*), sum(amount)::BIGINT
    FROM ${beneficiary_recent_projects}
)
