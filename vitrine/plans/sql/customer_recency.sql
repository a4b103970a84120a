SELECT s.id_cliente,
       s.nome_cliente,
       s.segmento_cliente,
       t.ultima_data,
       CAST(date_diff('day', t.ultima_data, (SELECT max(data) FROM s_vendas)) AS INTEGER) AS dias_sem_comprar,
       CAST(coalesce(t.c30, 0) AS BIGINT) AS compras_30_dias,
       CAST(coalesce(t.c90, 0) AS BIGINT) AS compras_90_dias
FROM g_segmentos s
LEFT JOIN (
    SELECT id_cliente,
           max(data) AS ultima_data,
           count(*) FILTER (WHERE data > (SELECT max(data) FROM s_vendas) - INTERVAL 30 DAY) AS c30,
           count(*) FILTER (WHERE data > (SELECT max(data) FROM s_vendas) - INTERVAL 90 DAY) AS c90
    FROM s_vendas GROUP BY id_cliente
) t ON s.id_cliente = t.id_cliente
