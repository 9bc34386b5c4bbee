SELECT 'partidos' AS endpoint, count(*) AS linhas FROM partidos
UNION ALL SELECT 'deputados', count(*) FROM deputados
UNION ALL SELECT 'frentes', count(*) FROM frentes
UNION ALL SELECT 'orgaos', count(*) FROM orgaos
UNION ALL SELECT 'eventos', count(*) FROM eventos
UNION ALL SELECT 'votacoes', count(*) FROM votacoes
UNION ALL SELECT 'frente_membros', count(*) FROM frente_membros
UNION ALL SELECT 'evento_deputados', count(*) FROM evento_deputados
UNION ALL SELECT 'votacao_votos', count(*) FROM votacao_votos
UNION ALL SELECT 'deputado_despesas', count(*) FROM deputado_despesas
