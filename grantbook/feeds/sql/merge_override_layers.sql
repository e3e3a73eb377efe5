SELECT numero_dossier AS application_no,
       code_commune AS commune_code,
       layer,
       CAST(count(*) OVER (PARTITION BY numero_dossier) AS INTEGER) AS layer_count,
       lag(code_commune) OVER (PARTITION BY numero_dossier ORDER BY layer) AS superseded_code
FROM (SELECT DISTINCT numero_dossier, layer, code_commune FROM location_overrides)
QUALIFY layer = max(layer) OVER (PARTITION BY numero_dossier)
