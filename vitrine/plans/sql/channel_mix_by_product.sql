SELECT t.id_produto,
       coalesce(p.nome_produto, 'Produto não cadastrado') AS nome_produto,
       coalesce(p.categoria, 'Não cadastrado') AS categoria,
       t.online AS receita_ecommerce,
       t.loja AS receita_loja_fisica,
       CAST(CASE WHEN t.total_c = 0 THEN NULL
                 ELSE ((2 * 10000 * t.online_c + t.total_c) // (2 * t.total_c)) * 0.0001 END AS DECIMAL(10, 4)) AS participacao_ecommerce
FROM (
    SELECT id_produto,
           CAST(coalesce(sum(receita) FILTER (WHERE canal_venda = 'ecommerce'), 0) AS DECIMAL(20, 2)) AS online,
           CAST(coalesce(sum(receita) FILTER (WHERE canal_venda = 'loja_fisica'), 0) AS DECIMAL(20, 2)) AS loja,
           CAST(coalesce(sum(receita * 100) FILTER (WHERE canal_venda = 'ecommerce'), 0) AS HUGEINT) AS online_c,
           CAST(coalesce(sum(receita * 100), 0) AS HUGEINT) AS total_c
    FROM s_vendas GROUP BY id_produto
) t
LEFT JOIN s_produtos p ON t.id_produto = p.id_produto
