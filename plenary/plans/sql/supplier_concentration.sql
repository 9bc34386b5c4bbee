-- Concentration of each member's documents on suppliers (a missing tax id is one supplier).
WITH per AS (
  SELECT id_deputado, cnpj_fornecedor, count(*) AS n FROM silver_expenses
  WHERE id_deputado IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_deputado ORDER BY n DESC, cnpj_fornecedor ASC NULLS LAST) AS r,
         sum(n) OVER (PARTITION BY id_deputado) AS tot
  FROM per
), agg AS (
  SELECT id_deputado, sum(n) AS n_documentos, count(*) AS n_fornecedores,
         CAST(sum(n * n) AS DOUBLE) / (CAST(sum(n) AS DOUBLE) * CAST(sum(n) AS DOUBLE)) AS hhi,
         max(CASE WHEN r = 1 THEN cnpj_fornecedor END) AS fornecedor_principal,
         max(CASE WHEN r = 1 THEN CAST(n AS DOUBLE) / tot END) AS participacao_principal
  FROM ranked GROUP BY id_deputado
)
SELECT a.id_deputado, m.nome, m.sigla_partido, m.sigla_uf, CAST(a.n_documentos AS BIGINT) AS n_documentos,
       a.n_fornecedores, a.hhi, a.fornecedor_principal, a.participacao_principal
FROM agg a LEFT JOIN silver_members m ON m.id_deputado = a.id_deputado
