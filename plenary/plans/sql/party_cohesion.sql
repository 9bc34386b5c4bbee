SELECT sigla_partido, avg(alinhamento) AS alinhamento_medio, count(*) AS qtd_votacoes
FROM ballot_cohesion GROUP BY sigla_partido
