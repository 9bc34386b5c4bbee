-- Latest landed row (ties on ingest time broken by the other columns, greatest first) per (member, document code); null codes are one key value.
SELECT _parent_id AS id_deputado, ano, mes, tipoDespesa AS tipo_despesa, codDocumento AS cod_documento,
       tipoDocumento, numDocumento, valorDocumento AS valor_documento, valorLiquido AS valor_liquido,
       valorGlosa AS valor_glosa,
       CAST(try_strptime(dataDocumento, ['%Y-%m-%d', '%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) AS TIMESTAMP) AS data_documento,
       nomeFornecedor AS nome_fornecedor, cnpjCpfFornecedor AS cnpj_fornecedor, urlDocumento
FROM deputado_despesas
QUALIFY row_number() OVER (PARTITION BY _parent_id, codDocumento ORDER BY CAST(_audit.ingest_ts AS TIMESTAMPTZ) DESC,
    ano DESC NULLS LAST, mes DESC NULLS LAST, tipoDespesa DESC NULLS LAST, tipoDocumento DESC NULLS LAST, numDocumento DESC NULLS LAST, valorDocumento DESC NULLS LAST, valorLiquido DESC NULLS LAST, valorGlosa DESC NULLS LAST, dataDocumento DESC NULLS LAST, nomeFornecedor DESC NULLS LAST, cnpjCpfFornecedor DESC NULLS LAST, urlDocumento DESC NULLS LAST) = 1
