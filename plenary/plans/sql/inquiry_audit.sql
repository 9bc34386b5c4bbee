SELECT id_orgao, sigla_orgao, nome_orgao, tipo_orgao, data_inicio, data_fim,
       CAST(data_fim - data_inicio AS INTEGER) AS duracao_dias,
       coalesce(data_fim - data_inicio > 180, false) AS excedeu_prazo
FROM silver_bodies
WHERE regexp_matches(lower(nome_orgao), 'cpi|cpmi|inquérito|inquerito')
