SELECT * FROM ${commune_context} WHERE commune_code = '13042'
