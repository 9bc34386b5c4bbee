WITH f AS (SELECT avg(alinhamento_medio) AS m, count(*) AS n FROM caucus_cohesion),
     p AS (SELECT avg(alinhamento_medio) AS m, count(*) AS n FROM party_cohesion)
SELECT f.m AS media_frentes, f.n AS n_frentes, p.m AS media_partidos, p.n AS n_partidos,
       f.m > p.m AS frentes_mais_coesas
FROM f, p
