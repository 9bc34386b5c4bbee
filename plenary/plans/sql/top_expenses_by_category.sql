WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY tipo_despesa ORDER BY valor_liquido DESC,
                               id_deputado ASC NULLS LAST, cod_documento ASC NULLS LAST) AS rank
  FROM silver_expenses WHERE tipo_despesa IS NOT NULL AND valor_liquido IS NOT NULL
)
SELECT r.tipo_despesa, CAST(r.rank AS INTEGER) AS rank, r.id_deputado, r.cod_documento, m.nome, m.sigla_partido,
       m.sigla_uf, r.valor_liquido, r.nome_fornecedor, r.cnpj_fornecedor, r.data_documento
FROM r LEFT JOIN silver_members m ON m.id_deputado = r.id_deputado
WHERE r.rank <= 10
