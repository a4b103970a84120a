SELECT CAST(coalesce(sum(receita), 0) AS DECIMAL(20, 2)) AS receita_total,
       CAST(coalesce(sum(total_vendas), 0) AS BIGINT) AS total_vendas,
       CAST(coalesce(sum(total_vendas) FILTER (WHERE canal_venda = 'ecommerce'), 0) AS BIGINT) AS vendas_ecommerce,
       CAST(coalesce(sum(total_vendas) FILTER (WHERE canal_venda = 'loja_fisica'), 0) AS BIGINT) AS vendas_loja_fisica
FROM g_temporais
