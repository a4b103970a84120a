SELECT categoria, CAST(sum(receita) AS DECIMAL(20, 2)) AS receita, CAST(count(*) AS BIGINT) AS produtos
FROM g_produtos WHERE ranking_receita <= 15 GROUP BY categoria
