SELECT * EXCLUDE (file_year) FROM ${investment_rows}
