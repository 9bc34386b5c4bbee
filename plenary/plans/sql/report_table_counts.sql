SELECT 'dim_member' AS tabela, count(*) AS linhas FROM dim_member
UNION ALL SELECT 'fact_vote', count(*) FROM fact_vote
UNION ALL SELECT 'fact_attendance', count(*) FROM fact_attendance
UNION ALL SELECT 'fact_expense', count(*) FROM fact_expense
ORDER BY linhas DESC
