SELECT teste, valor, CASE WHEN valor = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (
SELECT 'gold.vendas_detalhadas - mesmo nº de linhas' AS teste,
       CAST(abs((SELECT count(*) FROM g_detalhe) - (SELECT count(*) FROM s_vendas)) AS DOUBLE) AS valor
UNION ALL
SELECT 'gold.vendas_detalhadas - toda venda com segmento e região',
       CAST(count(*) FILTER (WHERE segmento_cliente IS NULL OR regiao IS NULL) AS DOUBLE)
FROM g_detalhe
)
