SELECT teste, valor, CASE WHEN valor = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (
SELECT 'gold.clientes_segmentacao - segmento válido' AS teste,
       CAST(count(*) FILTER (WHERE segmento_cliente IS NULL OR segmento_cliente NOT IN ('VIP', 'TOP_TIER', 'REGULAR')) AS DOUBLE) AS valor
FROM g_segmentos
UNION ALL
SELECT 'gold.clientes_segmentacao - nenhum VIP < R$ 22.000',
       CAST(count(*) FILTER (WHERE segmento_cliente = 'VIP' AND receita < 22000) AS DOUBLE)
FROM g_segmentos
)
