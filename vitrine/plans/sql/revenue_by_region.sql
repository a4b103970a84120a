SELECT regiao, CAST(sum(receita) AS DECIMAL(20, 2)) AS receita, CAST(count(*) AS BIGINT) AS clientes FROM g_segmentos GROUP BY regiao
