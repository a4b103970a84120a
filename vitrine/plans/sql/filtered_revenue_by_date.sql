SELECT data, CAST(sum(receita) AS DECIMAL(20, 2)) AS receita,
       CAST(sum(total_vendas) AS BIGINT) AS total_vendas, CAST(sum(itens_vendidos) AS BIGINT) AS itens_vendidos
FROM g_temporais GROUP BY data
