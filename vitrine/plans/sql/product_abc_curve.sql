SELECT id_produto, nome_produto, categoria, receita, ranking_receita,
       CAST(acumulada AS DECIMAL(20, 2)) AS receita_acumulada,
       CASE WHEN total <> 0 THEN
           CAST(((2 * 10000 * CAST(acumulada * 100 AS HUGEINT) + CAST(total * 100 AS HUGEINT)) // (2 * CAST(total * 100 AS HUGEINT))) * 0.01 AS DECIMAL(10, 2))
       END AS participacao_acumulada,
       CASE WHEN (acumulada - coalesce(receita, 0)) * 100 < total * 80 THEN 'A'
            WHEN (acumulada - coalesce(receita, 0)) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS classe_abc
FROM (
    SELECT *, sum(coalesce(receita, 0)) OVER (ORDER BY ranking_receita) AS acumulada, sum(coalesce(receita, 0)) OVER () AS total
    FROM g_produtos
)
ORDER BY ranking_receita
