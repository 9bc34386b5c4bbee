SELECT id_frente, max(nome_frente) OVER (PARTITION BY id_frente) AS nome_frente, sigla_partido, sigla_uf,
       n_membros, CAST(n_membros AS DOUBLE) / sum(n_membros) OVER (PARTITION BY id_frente) AS share
FROM (SELECT id_frente, max(nome_frente) AS nome_frente, sigla_partido, sigla_uf, count(*) AS n_membros
      FROM caucus_atlas GROUP BY id_frente, sigla_partido, sigla_uf)
