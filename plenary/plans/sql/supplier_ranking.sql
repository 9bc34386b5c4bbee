SELECT cnpj_fornecedor, nome_fornecedor, CAST(coalesce(sum(valor_liquido), 0) AS DECIMAL(28,2)) AS valor_total,
       count(cod_documento) AS qtd_documentos, count(DISTINCT id_deputado) AS qtd_deputados
FROM silver_expenses
GROUP BY ALL
ORDER BY valor_total DESC, cnpj_fornecedor ASC NULLS LAST, nome_fornecedor ASC NULLS LAST
LIMIT 100
