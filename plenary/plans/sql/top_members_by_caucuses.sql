SELECT id_deputado, nome, sigla_partido, sigla_uf, count(*) AS n_frentes
FROM caucus_atlas
WHERE id_deputado IS NOT NULL AND nome IS NOT NULL AND sigla_partido IS NOT NULL AND sigla_uf IS NOT NULL
GROUP BY ALL
ORDER BY n_frentes DESC, id_deputado
LIMIT 20
