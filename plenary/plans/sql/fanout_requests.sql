-- One request per child endpoint and parent position; yearly children once per year 2023..2026.
WITH keys AS (
  SELECT * FROM fanout_parent_keys
), years AS (
  SELECT k.endpoint, k.parent_pos, k.parent_id,
         CASE WHEN k.endpoint = 'deputado_despesas' THEN y ELSE NULL END AS ano
  FROM keys k, LATERAL (SELECT unnest(CASE WHEN k.endpoint = 'deputado_despesas'
                                           THEN range(2023, 2027) ELSE [NULL] END) AS y)
)
SELECT endpoint, parent_pos, parent_id, CAST(ano AS INTEGER) AS ano,
       replace(CASE endpoint
                 WHEN 'frente_membros' THEN '/frentes/{id}/membros'
                 WHEN 'evento_deputados' THEN '/eventos/{id}/deputados'
                 WHEN 'votacao_votos' THEN '/votacoes/{id}/votos'
                 WHEN 'deputado_despesas' THEN '/deputados/{id}/despesas' END, '{id}', parent_id) AS path,
       CASE WHEN endpoint = 'deputado_despesas'
            THEN MAP {'itens': '100', 'ordem': 'DESC', 'ordenarPor': 'ano', 'ano': CAST(ano AS VARCHAR)}
            ELSE CAST(MAP {} AS MAP(VARCHAR, VARCHAR)) END AS params
FROM years
