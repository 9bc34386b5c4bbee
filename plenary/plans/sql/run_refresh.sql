SELECT 'bronze' AS camada, 'partidos' AS tabela, (SELECT count(*) FROM partidos) AS linhas
UNION ALL SELECT 'bronze', 'deputados', (SELECT count(*) FROM deputados)
UNION ALL SELECT 'bronze', 'frentes', (SELECT count(*) FROM frentes)
UNION ALL SELECT 'bronze', 'orgaos', (SELECT count(*) FROM orgaos)
UNION ALL SELECT 'bronze', 'eventos', (SELECT count(*) FROM eventos)
UNION ALL SELECT 'bronze', 'votacoes', (SELECT count(*) FROM votacoes)
UNION ALL SELECT 'bronze', 'frente_membros', (SELECT count(*) FROM frente_membros)
UNION ALL SELECT 'bronze', 'evento_deputados', (SELECT count(*) FROM evento_deputados)
UNION ALL SELECT 'bronze', 'votacao_votos', (SELECT count(*) FROM votacao_votos)
UNION ALL SELECT 'bronze', 'deputado_despesas', (SELECT count(*) FROM deputado_despesas)
UNION ALL SELECT 'silver', tabela, linhas FROM parquet_sink
UNION ALL SELECT 'gold', tabela, linhas FROM build_gold
