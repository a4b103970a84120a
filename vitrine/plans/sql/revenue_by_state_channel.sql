SELECT estado, regiao, canal_venda, CAST(count(*) AS BIGINT) AS vendas, CAST(sum(quantidade) AS BIGINT) AS itens,
       CAST(sum(receita) AS DECIMAL(20, 2)) AS receita, CAST(count(DISTINCT id_cliente) AS BIGINT) AS clientes
FROM g_detalhe GROUP BY estado, regiao, canal_venda
