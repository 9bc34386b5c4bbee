SELECT id_deputado, cod_documento, nome, sigla_uf, tipo_despesa,
       CAST(round(CAST(CAST(valor_liquido AS DOUBLE) AS DECIMAL(38,12)), 2) AS DOUBLE) AS valor,
       CAST(round(CAST(zscore AS DECIMAL(38,12)), 1) AS DOUBLE) AS zscore
FROM expense_outliers
ORDER BY 7 DESC, id_deputado ASC NULLS LAST, cod_documento ASC NULLS LAST LIMIT 10
