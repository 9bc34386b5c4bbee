SELECT 'silver_parties' AS tabela, count(*) AS linhas FROM silver_parties
UNION ALL SELECT 'silver_members', count(*) FROM silver_members
UNION ALL SELECT 'silver_caucuses', count(*) FROM silver_caucuses
UNION ALL SELECT 'silver_bodies', count(*) FROM silver_bodies
UNION ALL SELECT 'silver_events', count(*) FROM silver_events
UNION ALL SELECT 'silver_ballots', count(*) FROM silver_ballots
UNION ALL SELECT 'silver_caucus_members', count(*) FROM silver_caucus_members
UNION ALL SELECT 'silver_attendance', count(*) FROM silver_attendance
UNION ALL SELECT 'silver_votes', count(*) FROM silver_votes
UNION ALL SELECT 'silver_expenses', count(*) FROM silver_expenses
