SELECT q.id_produto, q.nome_concorrente, q.preco_concorrente, q.data_coleta
FROM s_precos q
WHERE NOT EXISTS (SELECT 1 FROM s_produtos p WHERE p.id_produto = q.id_produto)
