-- Records of successful page bodies: list elements (objects only, positions kept) or a lone object.
WITH ok AS (
  SELECT request_id, endpoint, json_extract(body, '$.dados') AS dados
  FROM landed_pages
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END
), elems AS (
  SELECT request_id, endpoint, unnest(CAST(dados AS JSON[])) AS rec,
         unnest(range(len(CAST(dados AS JSON[])))) AS rec_pos
  FROM ok WHERE json_type(dados) = 'ARRAY'
  UNION ALL
  SELECT request_id, endpoint, dados, 0 FROM ok WHERE json_type(dados) = 'OBJECT'
)
SELECT request_id, endpoint, CAST(rec_pos AS INTEGER) AS rec_pos,
       CASE WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) END AS id,
       CAST(rec AS VARCHAR) AS record
FROM elems WHERE json_type(rec) = 'OBJECT'
