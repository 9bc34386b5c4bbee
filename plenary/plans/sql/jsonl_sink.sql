SELECT 'votacao_votos' AS entity, count(*) AS rows FROM votacao_votos
