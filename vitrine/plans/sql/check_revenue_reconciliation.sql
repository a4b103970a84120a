SELECT teste, valor, CASE WHEN valor = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (
SELECT 'gold.' || m || ' - receita = silver.vendas' AS teste,
       CAST(abs(total - (SELECT coalesce(sum(receita), 0) FROM s_vendas)) AS DOUBLE) AS valor
FROM (
    SELECT 'clientes_segmentacao' AS m, coalesce(sum(receita), 0) AS total FROM g_segmentos
    UNION ALL SELECT 'vendas_temporais', coalesce(sum(receita), 0) FROM g_temporais
    UNION ALL SELECT 'vendas_produtos', coalesce(sum(receita), 0) FROM g_produtos
    UNION ALL SELECT 'vendas_detalhadas', coalesce(sum(receita), 0) FROM g_detalhe
)
)
