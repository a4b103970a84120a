SELECT 'produtos' AS tabela, CAST(count(*) AS BIGINT) AS linhas,
       CAST(count(DISTINCT {'k': id_produto}) AS BIGINT) AS chaves,
       CAST((SELECT count(*) FROM (SELECT id_produto FROM produtos GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS chaves_repetidas,
       CAST(count(*) - count(DISTINCT {'k': id_produto}) AS BIGINT) AS linhas_excedentes,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM produtos)) AS BIGINT) AS copias_exatas
FROM produtos
UNION ALL
SELECT 'clientes', count(*), count(DISTINCT {'k': id_cliente}),
       (SELECT count(*) FROM (SELECT id_cliente FROM clientes GROUP BY ALL HAVING count(*) > 1)),
       count(*) - count(DISTINCT {'k': id_cliente}),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clientes))
FROM clientes
UNION ALL
SELECT 'vendas', count(*), count(DISTINCT {'k': id_venda}),
       (SELECT count(*) FROM (SELECT id_venda FROM vendas GROUP BY ALL HAVING count(*) > 1)),
       count(*) - count(DISTINCT {'k': id_venda}),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vendas))
FROM vendas
UNION ALL
SELECT 'preco_competidores', count(*), count(DISTINCT {'a': id_produto, 'b': nome_concorrente}),
       (SELECT count(*) FROM (SELECT id_produto, nome_concorrente FROM preco_competidores GROUP BY ALL HAVING count(*) > 1)),
       count(*) - count(DISTINCT {'a': id_produto, 'b': nome_concorrente}),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM preco_competidores))
FROM preco_competidores
