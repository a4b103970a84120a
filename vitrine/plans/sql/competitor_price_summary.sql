SELECT nome_concorrente,
       CAST(count(*) AS BIGINT) AS produtos,
       CAST(count(*) FILTER (WHERE q.preco_concorrente < p.preco_atual) AS BIGINT) AS mais_baratos,
       CAST(count(*) FILTER (WHERE q.preco_concorrente > p.preco_atual) AS BIGINT) AS mais_caros,
       CAST(count(*) FILTER (WHERE q.preco_concorrente = p.preco_atual) AS BIGINT) AS iguais,
       CAST(count(*) FILTER (WHERE q.preco_suspeito) AS BIGINT) AS suspeitas,
       CAST(((2 * sum(((2 * CAST(q.preco_concorrente * 100 AS HUGEINT) * 10000000000000 + CAST(p.preco_atual * 100 AS HUGEINT))
                       // (2 * CAST(p.preco_atual * 100 AS HUGEINT))))
              + count(*) * 1000000000) // (2 * count(*) * 1000000000)) * 0.0001 AS DECIMAL(10, 4)) AS razao_media
FROM s_precos q JOIN s_produtos p ON q.id_produto = p.id_produto
GROUP BY nome_concorrente
