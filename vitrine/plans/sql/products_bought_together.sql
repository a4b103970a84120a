, itens AS (
    SELECT DISTINCT id_cliente, data, id_produto FROM s_vendas
    WHERE id_cliente <> 'C0000000007' AND data IS NOT NULL AND id_produto IS NOT NULL
),
cestas_produto AS (SELECT id_produto, count(*) AS n FROM itens GROUP BY id_produto),
pares AS (
    SELECT a.id_produto AS produto_a, b.id_produto AS produto_b, count(*) AS cestas
    FROM itens a JOIN itens b USING (id_cliente, data)
    WHERE a.id_produto < b.id_produto
    GROUP BY ALL
)
SELECT produto_a, produto_b, cestas, a.n AS cestas_a, b.n AS cestas_b,
       CAST(cestas AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT id_cliente, data FROM itens))
           / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pares
JOIN cestas_produto a ON a.id_produto = produto_a
JOIN cestas_produto b ON b.id_produto = produto_b
