SELECT *, CAST(CASE WHEN valor_tabela = 0 THEN NULL ELSE
           round(CAST(100 * desconto AS DOUBLE) / valor_tabela, 2) END AS DECIMAL(10, 2)) AS desconto_pct
FROM (
    SELECT CAST(date_trunc('month', v.data) AS DATE) AS mes,
           coalesce(p.categoria, 'Não cadastrado') AS categoria,
           count(*) AS vendas,
           count(*) FILTER (v.preco_unitario < p.preco_atual) AS vendas_com_desconto,
           CAST(sum(v.quantidade * p.preco_atual) AS DECIMAL(20, 2)) AS valor_tabela,
           CAST(sum(v.receita) AS DECIMAL(20, 2)) AS receita,
           CAST(sum(v.quantidade * p.preco_atual) - sum(v.receita) AS DECIMAL(20, 2)) AS desconto
    FROM s_vendas v JOIN s_produtos p ON v.id_produto = p.id_produto
    WHERE v.data IS NOT NULL AND v.receita IS NOT NULL AND p.preco_atual IS NOT NULL
    GROUP BY 1, 2
)
