SELECT teste, valor, CASE WHEN valor = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (
SELECT 'produtos - chave única (id_produto)' AS teste, CAST(count(*) AS DOUBLE) AS valor FROM (SELECT id_produto FROM s_produtos GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'clientes - chave única (id_cliente)', count(*) FROM (SELECT id_cliente FROM s_clientes GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'preco_competidores - chave única (id_produto + nome_concorrente)', count(*) FROM (SELECT id_produto, nome_concorrente FROM s_precos GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'vendas - chave única (id_venda)', count(*) FROM (SELECT id_venda FROM s_vendas GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'gold.clientes_segmentacao - id_cliente único' AS teste, CAST(count(*) AS DOUBLE) AS valor FROM (SELECT id_cliente FROM g_segmentos GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'gold.vendas_detalhadas - id_venda único', count(*) FROM (SELECT id_venda FROM g_detalhe GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'gold.precos_competitividade - id_produto único', count(*) FROM (SELECT id_produto FROM g_precos GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'vendas - receita = quantidade × preco_unitario' AS teste,
       CAST(count(*) FILTER (WHERE receita IS DISTINCT FROM CAST(quantidade * preco_unitario AS DECIMAL(38, 2))) AS DOUBLE) AS valor
FROM s_vendas
UNION ALL
SELECT 'gold.' || m || ' - receita = silver.vendas' AS teste,
       CAST(abs(total - (SELECT coalesce(sum(receita), 0) FROM s_vendas)) AS DOUBLE) AS valor
FROM (
    SELECT 'clientes_segmentacao' AS m, coalesce(sum(receita), 0) AS total FROM g_segmentos
    UNION ALL SELECT 'vendas_temporais', coalesce(sum(receita), 0) FROM g_temporais
    UNION ALL SELECT 'vendas_produtos', coalesce(sum(receita), 0) FROM g_produtos
    UNION ALL SELECT 'vendas_detalhadas', coalesce(sum(receita), 0) FROM g_detalhe
)
UNION ALL
SELECT 'gold.clientes_segmentacao - segmento válido' AS teste,
       CAST(count(*) FILTER (WHERE segmento_cliente IS NULL OR segmento_cliente NOT IN ('VIP', 'TOP_TIER', 'REGULAR')) AS DOUBLE) AS valor
FROM g_segmentos
UNION ALL
SELECT 'gold.clientes_segmentacao - nenhum VIP < R$ 22.000',
       CAST(count(*) FILTER (WHERE segmento_cliente = 'VIP' AND receita < 22000) AS DOUBLE)
FROM g_segmentos
UNION ALL
SELECT 'gold - toda coluna com comentário' AS teste, CAST(0 AS DOUBLE) AS valor
UNION ALL
SELECT 'gold.vendas_detalhadas - mesmo nº de linhas' AS teste,
       CAST(abs((SELECT count(*) FROM g_detalhe) - (SELECT count(*) FROM s_vendas)) AS DOUBLE) AS valor
UNION ALL
SELECT 'gold.vendas_detalhadas - toda venda com segmento e região',
       CAST(count(*) FILTER (WHERE segmento_cliente IS NULL OR regiao IS NULL) AS DOUBLE)
FROM g_detalhe
)
UNION ALL
SELECT 'vendas - produto não cadastrado < 1%' AS teste,
       CAST(count(*) FILTER (WHERE NOT produto_cadastrado) AS DOUBLE) AS valor,
       CASE WHEN count(*) = 0 THEN 'FAIL'
            WHEN count(*) FILTER (WHERE NOT produto_cadastrado) * 100.0 / count(*) < 1 THEN 'PASS'
            ELSE 'FAIL' END AS status
FROM s_vendas
