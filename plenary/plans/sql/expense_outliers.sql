-- z-score of net value within (category, member's state), sample deviation, row included.
WITH e AS (
  SELECT x.*, m.nome, m.sigla_partido, m.sigla_uf
  FROM silver_expenses x LEFT JOIN silver_members m ON m.id_deputado = x.id_deputado
), g AS (
  SELECT tipo_despesa, sigla_uf, avg(CAST(valor_liquido AS DOUBLE)) AS media_grupo,
         stddev_samp(CAST(valor_liquido AS DOUBLE)) AS desvio_grupo
  FROM e WHERE tipo_despesa IS NOT NULL AND sigla_uf IS NOT NULL GROUP BY ALL
), z AS (
  SELECT e.*, g.media_grupo, g.desvio_grupo,
         CASE WHEN g.desvio_grupo <> 0 THEN (CAST(e.valor_liquido AS DOUBLE) - g.media_grupo) / g.desvio_grupo END AS zscore
  FROM e JOIN g USING (tipo_despesa, sigla_uf)
)
SELECT id_deputado, cod_documento, nome, sigla_partido, sigla_uf, tipo_despesa, valor_liquido, media_grupo,
       desvio_grupo, zscore, nome_fornecedor, cnpj_fornecedor, data_documento
FROM z WHERE abs(zscore) > 3.0
