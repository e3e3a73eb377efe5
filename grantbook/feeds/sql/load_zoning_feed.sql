SELECT lpad(insee_com, 5, '0') AS commune_code,
       CAST(id_pvd <> '' AS INTEGER) AS pvd,
       CAST(id_acv <> '' AS INTEGER) AS acv,
       CAST(id_va <> '' AS INTEGER) AS va,
       CAST(id_ti <> '' AS INTEGER) AS ti,
       CAST(id_fs <> '' AS INTEGER) AS fs,
       CAST(id_cite <> '' AS INTEGER) AS cite_edu
FROM (SELECT trim(coalesce(COLUMNS(*), ''), ${spaces}) FROM commune_zoning WHERE insee_com IS NOT NULL)
