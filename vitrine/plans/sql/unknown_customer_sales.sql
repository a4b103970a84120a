SELECT v.id_cliente,
       CAST(count(*) AS BIGINT) AS vendas,
       CAST(sum(v.receita) AS DECIMAL(20, 2)) AS receita,
       min(v.data_venda) AS primeira_venda,
       max(v.data_venda) AS ultima_venda
FROM s_vendas v
WHERE NOT EXISTS (SELECT 1 FROM s_clientes c WHERE c.id_cliente = v.id_cliente)
GROUP BY v.id_cliente
