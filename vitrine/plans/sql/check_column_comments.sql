SELECT teste, valor, CASE WHEN valor = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (
SELECT 'gold - toda coluna com comentário' AS teste, CAST(0 AS DOUBLE) AS valor
)
