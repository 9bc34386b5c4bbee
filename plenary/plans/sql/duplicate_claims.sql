SELECT regexp_replace(cnpj_fornecedor, '[^0-9]', '', 'g') AS cnpj, trim(numDocumento, ' ') AS numero, count(*) AS n_reembolsos,
       count(DISTINCT id_deputado) AS n_deputados, CAST(coalesce(sum(valor_liquido), 0) AS DECIMAL(28, 2)) AS valor_total
FROM silver_expenses
WHERE regexp_replace(cnpj_fornecedor, '[^0-9]', '', 'g') <> '' AND trim(numDocumento, ' ') <> ''
GROUP BY 1, 2 HAVING count(*) > 1
