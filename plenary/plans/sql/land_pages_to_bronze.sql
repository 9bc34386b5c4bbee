WITH outcomes AS (
  SELECT endpoint,
         count(*) FILTER (WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END) AS pages_ok,
         count(*) FILTER (WHERE http_status = 200 AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END, false)) AS pages_bad,
         count(*) FILTER (WHERE http_status <> 200) AS pages_failed
  FROM landed_pages GROUP BY endpoint
), recs AS (SELECT endpoint, count(*) AS records FROM envelope_records GROUP BY endpoint)
SELECT o.endpoint, coalesce(r.records, 0) AS records, o.pages_ok, o.pages_bad, o.pages_failed
FROM outcomes o LEFT JOIN recs r USING (endpoint)
