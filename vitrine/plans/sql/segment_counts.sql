SELECT segmento_cliente, CAST(count(*) AS BIGINT) AS clientes, CAST(sum(receita) AS DECIMAL(20, 2)) AS receita FROM g_segmentos GROUP BY segmento_cliente
