WITH s AS (
  SELECT sigla_uf AS uf, * FROM escola UNION ALL SELECT 'BR', * FROM escola
), y AS (SELECT DISTINCT uf, ano FROM s WHERE ano BETWEEN 2020 AND 2024 AND uf IS NOT NULL),
n(code, rede_nome) AS (VALUES ('1', 'federal'), ('2', 'estadual'), ('3', 'municipal'), ('4', 'privada')),
t AS (
  SELECT uf, ano, rede,
         sum(coalesce(quantidade_matricula_medio_tecnico, 0) + coalesce(quantidade_matricula_profissional_tecnica_concomitante, 0)) AS a,
         sum(coalesce(quantidade_matricula_medio, 0) + coalesce(quantidade_matricula_profissional_tecnica_concomitante, 0)) AS b
  FROM s GROUP BY ALL
)
SELECT y.uf, y.ano, n.rede_nome AS rede,
       CASE WHEN coalesce(b, 0) = 0 THEN 0.0
            ELSE least(100.0, floor((20000 * a + b)::HUGEINT // (2 * b)::HUGEINT) / 100.0) END::DOUBLE AS valor
FROM y CROSS JOIN n LEFT JOIN t ON t.uf = y.uf AND t.ano = y.ano AND t.rede = n.code
