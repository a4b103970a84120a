SELECT 'vendas - produto não cadastrado < 1%' AS teste,
       CAST(count(*) FILTER (WHERE NOT produto_cadastrado) AS DOUBLE) AS valor,
       CASE WHEN count(*) = 0 THEN 'FAIL'
            WHEN count(*) FILTER (WHERE NOT produto_cadastrado) * 100.0 / count(*) < 1 THEN 'PASS'
            ELSE 'FAIL' END AS status
FROM s_vendas
