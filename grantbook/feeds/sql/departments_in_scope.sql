SELECT unnest(['04', '05', '06', '13', '83', '84']) AS department
