SELECT CAST(date_trunc('month', f.primeira) AS DATE) AS mes_primeira_compra,
       CAST(count(*) AS BIGINT) AS clientes,
       CASE WHEN max(f.primeira) + INTERVAL 30 DAY <= (SELECT max(data_venda) FROM s_vendas) THEN CAST(((2 * 10000 * count(*) FILTER (WHERE s.segunda <= f.primeira + INTERVAL 30 DAY) + count(*)) // (2 * count(*))) * 0.0001 AS DECIMAL(10, 4)) END AS recompra_30_dias,
       CASE WHEN max(f.primeira) + INTERVAL 60 DAY <= (SELECT max(data_venda) FROM s_vendas) THEN CAST(((2 * 10000 * count(*) FILTER (WHERE s.segunda <= f.primeira + INTERVAL 60 DAY) + count(*)) // (2 * count(*))) * 0.0001 AS DECIMAL(10, 4)) END AS recompra_60_dias,
       CASE WHEN max(f.primeira) + INTERVAL 90 DAY <= (SELECT max(data_venda) FROM s_vendas) THEN CAST(((2 * 10000 * count(*) FILTER (WHERE s.segunda <= f.primeira + INTERVAL 90 DAY) + count(*)) // (2 * count(*))) * 0.0001 AS DECIMAL(10, 4)) END AS recompra_90_dias
FROM (SELECT id_cliente, min(data_venda) AS primeira FROM s_vendas GROUP BY id_cliente) f
LEFT JOIN (
    SELECT v.id_cliente, min(v.data_venda) AS segunda
    FROM s_vendas v
    JOIN (SELECT id_cliente, min(data_venda) AS primeira FROM s_vendas GROUP BY id_cliente) p
      ON v.id_cliente = p.id_cliente AND v.data_venda > p.primeira
    GROUP BY v.id_cliente
) s ON f.id_cliente = s.id_cliente
GROUP BY ALL
