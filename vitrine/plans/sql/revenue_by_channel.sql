SELECT canal_venda, CAST(sum(receita) AS DECIMAL(20, 2)) AS receita FROM g_temporais GROUP BY canal_venda
