SELECT data, canal_venda, CAST(count(DISTINCT id_cliente) AS BIGINT) AS clientes_unicos,
       CAST(count(*) AS BIGINT) AS vendas, CAST(sum(receita) AS DECIMAL(20, 2)) AS receita
FROM s_vendas GROUP BY data, canal_venda
UNION ALL
SELECT data, 'todos', count(DISTINCT id_cliente), count(*), sum(receita) FROM s_vendas GROUP BY data
