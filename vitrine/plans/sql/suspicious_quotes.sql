SELECT q.id_produto, q.nome_concorrente, q.preco_concorrente, p.preco_atual AS nosso_preco,
       CAST(((2 * 10000 * CAST(q.preco_concorrente * 100 AS HUGEINT) + CAST(p.preco_atual * 100 AS HUGEINT))
             // (2 * CAST(p.preco_atual * 100 AS HUGEINT))) * 0.0001 AS DECIMAL(10, 4)) AS razao,
       q.data_coleta
FROM s_precos q JOIN s_produtos p ON q.id_produto = p.id_produto
WHERE q.preco_suspeito
