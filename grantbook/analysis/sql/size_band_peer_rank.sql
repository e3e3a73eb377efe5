SELECT *,
       median(amount_per_inhabitant) OVER (PARTITION BY size_band) AS band_median,
       count(*) OVER (PARTITION BY size_band) AS peers,
       rank() OVER (PARTITION BY size_band ORDER BY amount_per_inhabitant DESC) AS rank_no
FROM (
    SELECT commune_code, size_band, amount::DOUBLE / population AS amount_per_inhabitant
    FROM ${inhabited_communes}
    WHERE size_band <> ''
)
