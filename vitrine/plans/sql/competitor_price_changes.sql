SELECT id_produto, nome_concorrente, coleta AS data_coleta, preco AS preco_concorrente,
       data_anterior, preco_anterior,
       CAST(CASE WHEN preco_anterior = 0 THEN NULL ELSE
           round(CAST(100 * (preco - preco_anterior) AS DOUBLE) / preco_anterior, 2) END AS DECIMAL(20, 2)) AS variacao_pct
FROM (
    SELECT *, lag(coleta) OVER par AS data_anterior, lag(preco) OVER par AS preco_anterior
    FROM (SELECT DISTINCT id_produto, nome_concorrente, coleta, preco FROM s_cotacoes WHERE coleta IS NOT NULL)
    WINDOW par AS (PARTITION BY id_produto, nome_concorrente ORDER BY coleta)
)
WHERE data_anterior IS NOT NULL
