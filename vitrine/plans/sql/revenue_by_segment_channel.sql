SELECT segmento_cliente, canal_venda, CAST(date_trunc('month', data) AS DATE) AS mes, CAST(count(*) AS BIGINT) AS vendas,
       CAST(sum(receita) AS DECIMAL(20, 2)) AS receita, CAST(count(DISTINCT id_cliente) AS BIGINT) AS clientes
FROM g_detalhe GROUP BY ALL
