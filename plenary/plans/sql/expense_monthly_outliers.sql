-- Filing months far above the member's median month (robust z-score from the median absolute deviation).
WITH monthly AS (
  SELECT id_deputado, ano, mes, CAST(coalesce(sum(valor_liquido), 0) AS DOUBLE) AS total
  FROM silver_expenses WHERE id_deputado IS NOT NULL GROUP BY ALL
), center AS (
  SELECT id_deputado, quantile_cont(total, 0.5) AS mediana, count(*) AS n_meses FROM monthly GROUP BY ALL
), spread AS (
  SELECT m.id_deputado, quantile_cont(abs(m.total - c.mediana), 0.5) AS mad
  FROM monthly m JOIN center c USING (id_deputado) GROUP BY ALL
), scored AS (
  SELECT m.*, c.mediana, s.mad, c.n_meses,
         CASE WHEN s.mad > 0 THEN (m.total - c.mediana) / (1.4826 * s.mad) END AS z_robusto
  FROM monthly m JOIN center c USING (id_deputado) JOIN spread s USING (id_deputado)
)
SELECT s.id_deputado, d.nome, d.sigla_partido, d.sigla_uf, s.ano, s.mes, s.total, s.mediana, s.mad, s.n_meses,
       s.z_robusto
FROM scored s LEFT JOIN silver_members d ON d.id_deputado = s.id_deputado
WHERE s.z_robusto > 3.5
