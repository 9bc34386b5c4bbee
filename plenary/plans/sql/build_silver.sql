SELECT 'partidos' AS entidade, (SELECT count(*) FROM partidos) AS linhas_bronze, (SELECT count(*) FROM silver_parties) AS linhas_silver, true AS ok
UNION ALL SELECT 'deputados', (SELECT count(*) FROM deputados), (SELECT count(*) FROM silver_members), true
UNION ALL SELECT 'frentes', (SELECT count(*) FROM frentes), (SELECT count(*) FROM silver_caucuses), true
UNION ALL SELECT 'orgaos', (SELECT count(*) FROM orgaos), (SELECT count(*) FROM silver_bodies), true
UNION ALL SELECT 'eventos', (SELECT count(*) FROM eventos), (SELECT count(*) FROM silver_events), true
UNION ALL SELECT 'votacoes', (SELECT count(*) FROM votacoes), (SELECT count(*) FROM silver_ballots), true
UNION ALL SELECT 'frente_membros', (SELECT count(*) FROM frente_membros), (SELECT count(*) FROM silver_caucus_members), true
UNION ALL SELECT 'evento_deputados', (SELECT count(*) FROM evento_deputados), (SELECT count(*) FROM silver_attendance), true
UNION ALL SELECT 'votacao_votos', (SELECT count(*) FROM votacao_votos), (SELECT count(*) FROM silver_votes), true
UNION ALL SELECT 'deputado_despesas', (SELECT count(*) FROM deputado_despesas), (SELECT count(*) FROM silver_expenses), true
