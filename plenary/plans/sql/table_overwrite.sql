SELECT 1 AS ordem, 'silver.expenses' AS tabela, count(*) AS linhas FROM silver_members
UNION ALL
SELECT 2, 'silver.expenses', count(*) FROM silver_expenses
