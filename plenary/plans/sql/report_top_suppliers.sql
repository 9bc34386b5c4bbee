SELECT nome_fornecedor, cnpj_fornecedor, valor_total, qtd_documentos, qtd_deputados
FROM supplier_ranking
ORDER BY valor_total DESC, cnpj_fornecedor ASC NULLS LAST, nome_fornecedor ASC NULLS LAST LIMIT 10
