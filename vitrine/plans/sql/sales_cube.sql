SELECT CASE WHEN grouping(mes) = 1 THEN 'todos' ELSE mes END AS mes,
       CASE WHEN grouping(canal_venda) = 1 THEN 'todos' ELSE canal_venda END AS canal_venda,
       CASE WHEN grouping(regiao) = 1 THEN 'todos' ELSE regiao END AS regiao,
       CASE WHEN grouping(categoria) = 1 THEN 'todos' ELSE categoria END AS categoria,
       CAST(count(*) AS BIGINT) AS vendas,
       CAST(coalesce(sum(quantidade), 0) AS BIGINT) AS itens,
       CAST(coalesce(sum(receita), 0) AS DECIMAL(20, 2)) AS receita,
       CAST(count(DISTINCT id_cliente) AS BIGINT) AS clientes
FROM (
    SELECT strftime(v.data, '%Y-%m') AS mes, v.canal_venda, c.regiao, coalesce(p.categoria, 'Não cadastrado') AS categoria,
           v.quantidade, v.receita, v.id_cliente
    FROM s_vendas v
    LEFT JOIN s_produtos p ON v.id_produto = p.id_produto
    LEFT JOIN s_clientes c ON v.id_cliente = c.id_cliente
) linhas
GROUP BY CUBE (mes, canal_venda, regiao, categoria)
