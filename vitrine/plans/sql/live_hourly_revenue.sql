SELECT data, hora, CAST(count(*) AS BIGINT) AS total_vendas,
       CAST(coalesce(sum(receita), 0) AS DECIMAL(20, 2)) AS receita,
       CAST(0 AS BIGINT) AS vendas_atrasadas, CAST(0 AS DECIMAL(20, 2)) AS receita_atrasada
FROM s_vendas
WHERE data_venda IS NOT NULL
GROUP BY data, hora
