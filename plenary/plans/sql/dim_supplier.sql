WITH e AS (
  SELECT nullif(regexp_replace(cnpj_fornecedor, '[^0-9]', '', 'g'), '') AS cnpj, nome_fornecedor AS spelled, data_documento FROM silver_expenses
), named AS (
  SELECT cnpj, spelled, CASE WHEN cnpj IS NULL THEN spelled END AS only_name, count(*) AS n FROM e GROUP BY ALL
), best AS (
  SELECT cnpj, only_name, spelled AS nome FROM named
  QUALIFY row_number() OVER (PARTITION BY cnpj, only_name ORDER BY spelled IS NULL, n DESC, spelled) = 1
)
SELECT g.cnpj, best.nome, n_nomes, n_despesas, primeira_despesa, ultima_despesa
FROM (SELECT cnpj, CASE WHEN cnpj IS NULL THEN spelled END AS only_name, count(DISTINCT spelled) AS n_nomes, count(*) AS n_despesas,
             min(data_documento) AS primeira_despesa, max(data_documento) AS ultima_despesa FROM e GROUP BY 1, 2) g
JOIN best ON g.cnpj IS NOT DISTINCT FROM best.cnpj AND g.only_name IS NOT DISTINCT FROM best.only_name
