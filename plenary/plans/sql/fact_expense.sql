SELECT id_deputado, ano, mes, tipo_despesa, valor_liquido, nome_fornecedor, cnpj_fornecedor,
       data_documento, cod_documento
FROM silver_expenses
