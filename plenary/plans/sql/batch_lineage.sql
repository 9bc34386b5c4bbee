SELECT *, TIMESTAMP '2027-01-10 03:04:05.678' AS ingest_ts, '20270110T030405' AS run_id, 'deputados' AS endpoint
FROM deputados
