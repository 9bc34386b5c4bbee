SELECT * FROM silver_expenses
