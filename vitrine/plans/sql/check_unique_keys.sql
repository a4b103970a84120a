SELECT teste, valor, CASE WHEN valor = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (
SELECT 'produtos - chave única (id_produto)' AS teste, CAST(count(*) AS DOUBLE) AS valor FROM (SELECT id_produto FROM s_produtos GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'clientes - chave única (id_cliente)', count(*) FROM (SELECT id_cliente FROM s_clientes GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'preco_competidores - chave única (id_produto + nome_concorrente)', count(*) FROM (SELECT id_produto, nome_concorrente FROM s_precos GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'vendas - chave única (id_venda)', count(*) FROM (SELECT id_venda FROM s_vendas GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'gold.clientes_segmentacao - id_cliente único' AS teste, CAST(count(*) AS DOUBLE) AS valor FROM (SELECT id_cliente FROM g_segmentos GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'gold.vendas_detalhadas - id_venda único', count(*) FROM (SELECT id_venda FROM g_detalhe GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'gold.precos_competitividade - id_produto único', count(*) FROM (SELECT id_produto FROM g_precos GROUP BY ALL HAVING count(*) > 1)
)
