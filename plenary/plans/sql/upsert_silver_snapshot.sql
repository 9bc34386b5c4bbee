-- Keys of the batch landed at or after the cut, against silver expenses of the rows landed before it.
WITH typed AS (
  SELECT *, CAST(_audit.ingest_ts AS TIMESTAMPTZ) AS t FROM deputado_despesas
), latest AS (
  SELECT *, CAST(t < TIMESTAMPTZ '2027-01-01 00:00:00+00' AS BOOLEAN) AS is_old FROM typed
), pick AS (
  SELECT * FROM latest
  QUALIFY row_number() OVER (PARTITION BY is_old, _parent_id, codDocumento ORDER BY t DESC,
    ano DESC NULLS LAST, mes DESC NULLS LAST, tipoDespesa DESC NULLS LAST, tipoDocumento DESC NULLS LAST,
    numDocumento DESC NULLS LAST, valorDocumento DESC NULLS LAST, valorLiquido DESC NULLS LAST,
    valorGlosa DESC NULLS LAST, dataDocumento DESC NULLS LAST, nomeFornecedor DESC NULLS LAST,
    cnpjCpfFornecedor DESC NULLS LAST, urlDocumento DESC NULLS LAST) = 1
), old AS (SELECT * FROM pick WHERE is_old), batch AS (SELECT * FROM pick WHERE NOT is_old),
acted AS (
  SELECT CASE
           WHEN o._parent_id IS NULL AND o.codDocumento IS NULL AND o.t IS NULL THEN 'inserted'
           WHEN (b.ano, b.mes, b.tipoDespesa, b.tipoDocumento, b.numDocumento, b.valorDocumento, b.valorLiquido,
                 b.valorGlosa, b.dataDocumento, b.nomeFornecedor, b.cnpjCpfFornecedor, b.urlDocumento)
                IS DISTINCT FROM
                (o.ano, o.mes, o.tipoDespesa, o.tipoDocumento, o.numDocumento, o.valorDocumento, o.valorLiquido,
                 o.valorGlosa, o.dataDocumento, o.nomeFornecedor, o.cnpjCpfFornecedor, o.urlDocumento) THEN 'updated'
           ELSE 'unchanged' END AS acao
  FROM batch b LEFT JOIN old o
    ON b._parent_id IS NOT DISTINCT FROM o._parent_id AND b.codDocumento IS NOT DISTINCT FROM o.codDocumento
)
SELECT a.acao, count(x.acao) AS linhas
FROM (VALUES ('inserted'), ('updated'), ('unchanged')) a(acao) LEFT JOIN acted x USING (acao)
GROUP BY a.acao
