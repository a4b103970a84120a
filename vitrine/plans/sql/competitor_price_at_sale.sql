SELECT v.id_venda, v.data_venda, v.id_produto, v.preco_unitario, q.nome_concorrente, q.preco AS preco_concorrente,
       q.coleta AS data_coleta,
       CAST(CASE WHEN q.preco = 0 THEN NULL ELSE
           round(CAST(100 * (v.preco_unitario - q.preco) AS DOUBLE) / q.preco, 2) END AS DECIMAL(20, 2)) AS diferenca_pct
FROM s_vendas v
ASOF LEFT JOIN (
    SELECT * FROM s_cotacoes
    WHERE id_produto IS NOT NULL AND coleta IS NOT NULL AND preco IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_produto, coleta ORDER BY preco, nome_concorrente) = 1
) q ON v.id_produto = q.id_produto AND v.data_venda >= q.coleta
