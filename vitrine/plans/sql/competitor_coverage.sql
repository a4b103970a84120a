SELECT * FROM (
WITH catalogue AS (
    SELECT id_produto, coalesce(categoria, 'Não cadastrado') AS categoria FROM s_produtos
), quoted AS (
    SELECT c.categoria, s.nome_concorrente, s.id_produto FROM s_precos s JOIN catalogue c ON s.id_produto = c.id_produto
)
SELECT c.categoria,
       n.nome_concorrente,
       CAST(c.produtos AS BIGINT) AS produtos,
       CAST(count(DISTINCT q.id_produto) AS BIGINT) AS produtos_cotados,
       CAST(((2 * 10000 * count(DISTINCT q.id_produto) + c.produtos) // (2 * c.produtos)) * 0.0001 AS DECIMAL(10, 4)) AS cobertura
FROM (SELECT categoria, count(*) AS produtos FROM catalogue GROUP BY ALL) c
CROSS JOIN (SELECT DISTINCT nome_concorrente FROM quoted) n
LEFT JOIN quoted q ON q.categoria = c.categoria AND q.nome_concorrente = n.nome_concorrente
GROUP BY c.categoria, n.nome_concorrente, c.produtos
)
