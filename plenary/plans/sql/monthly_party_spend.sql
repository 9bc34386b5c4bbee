SELECT e.ano, e.mes, m.sigla_partido, CAST(coalesce(sum(e.valor_liquido), 0) AS DECIMAL(28,2)) AS total,
       count(e.cod_documento) AS qtd
FROM silver_expenses e JOIN silver_members m ON m.id_deputado = e.id_deputado
WHERE m.sigla_partido IS NOT NULL
GROUP BY ALL
