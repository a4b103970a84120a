SELECT teste, valor, CASE WHEN valor = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (
SELECT 'vendas - receita = quantidade × preco_unitario' AS teste,
       CAST(count(*) FILTER (WHERE receita IS DISTINCT FROM CAST(quantidade * preco_unitario AS DECIMAL(38, 2))) AS DOUBLE) AS valor
FROM s_vendas
)
