SELECT 'name' AS via, * FROM silver_parties
UNION ALL
SELECT 'path' AS via, * FROM silver_parties
