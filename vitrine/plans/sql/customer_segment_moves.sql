, meses AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(data)), date_trunc('month', max(data)), INTERVAL 1 MONTH)) AS DATE) AS mes
    FROM s_vendas
),
acumulado AS (
    SELECT m.mes, c.id_cliente,
           sum(v.receita) FILTER (WHERE v.data < m.mes) AS antes,
           sum(v.receita) FILTER (WHERE v.data < m.mes + INTERVAL 1 MONTH) AS depois
    FROM meses m
    CROSS JOIN s_clientes c
    LEFT JOIN (
        SELECT id_cliente, CAST(date_trunc('month', data) AS DATE) AS data, sum(receita) AS receita
        FROM s_vendas GROUP BY ALL
    ) v ON v.id_cliente = c.id_cliente
    GROUP BY ALL
)
SELECT mes,
       CASE WHEN antes >= 22000 THEN 'VIP' WHEN antes >= 17000 THEN 'TOP_TIER' ELSE 'REGULAR' END AS segmento_anterior,
       CASE WHEN depois >= 22000 THEN 'VIP' WHEN depois >= 17000 THEN 'TOP_TIER' ELSE 'REGULAR' END AS segmento_atual,
       count(*) AS clientes
FROM acumulado
GROUP BY ALL
