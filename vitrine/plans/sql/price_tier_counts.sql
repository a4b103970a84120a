SELECT p.faixa_preco,
       CAST(count(DISTINCT p.id_produto) AS BIGINT) AS produtos,
       CAST(count(v.id_venda) AS BIGINT) AS vendas,
       CAST(coalesce(sum(v.receita), 0) AS DECIMAL(20, 2)) AS receita
FROM s_produtos p LEFT JOIN s_vendas v ON v.id_produto = p.id_produto
GROUP BY p.faixa_preco
