SELECT teste, valor, CASE WHEN valor = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (
SELECT 'produtos - chave única (id_produto)' AS teste, CAST(count(*) AS DOUBLE) AS valor FROM (SELECT id_produto FROM s_produtos GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'clientes - chave única (id_cliente)', count(*) FROM (SELECT id_cliente FROM s_clientes GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'preco_competidores - chave única (id_produto + nome_concorrente)', count(*) FROM (SELECT id_produto, nome_concorrente FROM s_precos GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'vendas - chave única (id_venda)', count(*) FROM (SELECT id_venda FROM s_vendas GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'vendas - receita = quantidade × preco_unitario' AS teste,
       CAST(count(*) FILTER (WHERE receita IS DISTINCT FROM CAST(quantidade * preco_unitario AS DECIMAL(38, 2))) AS DOUBLE) AS valor
FROM s_vendas
)
UNION ALL
SELECT 'vendas - produto não cadastrado < 1%' AS teste,
       CAST(count(*) FILTER (WHERE NOT produto_cadastrado) AS DOUBLE) AS valor,
       CASE WHEN count(*) = 0 THEN 'FAIL'
            WHEN count(*) FILTER (WHERE NOT produto_cadastrado) * 100.0 / count(*) < 1 THEN 'PASS'
            ELSE 'FAIL' END AS status
FROM s_vendas
