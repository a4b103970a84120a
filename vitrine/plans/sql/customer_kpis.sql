SELECT CAST(count(*) AS BIGINT) AS total_clientes,
       CAST(count(*) FILTER (WHERE segmento_cliente = 'VIP') AS BIGINT) AS clientes_vip,
       CAST(CASE WHEN sum(total_compras) = 0 THEN NULL
                 ELSE ((2 * CAST(sum(receita * 100) AS HUGEINT) + sum(total_compras)) // (2 * sum(total_compras))) * 0.01 END
            AS DECIMAL(10, 2)) AS ticket_medio,
       (SELECT nome_cliente FROM g_segmentos WHERE ranking_receita = 1) AS maior_cliente,
       (SELECT estado FROM g_segmentos WHERE ranking_receita = 1) AS maior_cliente_estado,
       (SELECT receita FROM g_segmentos WHERE ranking_receita = 1) AS maior_cliente_receita
FROM g_segmentos
