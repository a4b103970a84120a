SELECT v.id_produto,
       bool_or(p.id_produto IS NOT NULL) AS no_catalogo,
       CAST(count(*) AS BIGINT) AS vendas,
       CAST(sum(v.receita) AS DECIMAL(20, 2)) AS receita,
       min(v.data_venda) AS primeira_venda,
       max(v.data_venda) AS ultima_venda
FROM s_vendas v LEFT JOIN s_produtos p ON v.id_produto = p.id_produto
WHERE NOT v.produto_cadastrado
GROUP BY v.id_produto
