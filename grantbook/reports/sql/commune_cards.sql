SELECT dense_rank() OVER (ORDER BY c.amount DESC, commune_code) AS rank_no,
       commune_code,
       trim(coalesce(commune_name, ''), ${spaces}) AS commune_name,
       trim(department, ${spaces}) AS department,
       projects,
       round_even(c.amount, 0)::BIGINT AS amount,
       round_even(project_cost, 0)::BIGINT AS project_cost,
       first_year, last_year, scheme_count,
       round_even(population, 0)::BIGINT AS population,
       nullif(size_band, '') AS size_band,
       nullif(region, '') AS region,
       nullif(list_where(['Rurale', 'Montagne', 'Touristique'],
                         [lower(trim(coalesce(trait, ''), ${spaces})) IN ('oui', '1', 'true')
                          FOR trait IN [rural, mountain, tourist]]), []) AS traits,
       round_even(savings, 0)::BIGINT AS savings,
       round_even(debt, 0)::BIGINT AS debt,
       round_even(equipment, 0)::BIGINT AS equipment,
       round_even(revenue, 0)::BIGINT AS revenue,
       nullif(list_where(['PVD', 'ACV', 'VA', 'TI', 'FS', 'Cité édu.'],
                         [coalesce(flag, 0) = 1 FOR flag IN [pvd, acv, va, ti, fs, cite_edu]]), []) AS zonings,
       if(median_income > 0, round_even(median_income, 0), NULL)::BIGINT AS median_income,
       if(households > 0, round_even(households, 0), NULL)::BIGINT AS households,
       if(gini > 0, round_even(gini::VARCHAR::DECIMAL(30, 12), 3), NULL)::DOUBLE AS gini,
       if(COLUMNS('_share') > 0, round_even(COLUMNS('_share')::VARCHAR::DECIMAL(30, 12), 1), NULL)::DOUBLE
FROM ${commune_context} c
