SELECT * FROM inquiry_audit ORDER BY data_inicio DESC NULLS LAST, id_orgao
