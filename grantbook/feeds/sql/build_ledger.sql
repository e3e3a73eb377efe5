SELECT * EXCLUDE (file_year, rule_name, new_code) REPLACE (new_code AS commune_code) FROM ${recoded_rows}
