SELECT g.id_produto, g.nome_produto, g.categoria, g.nosso_preco, g.preco_minimo_concorrentes, g.preco_medio_concorrentes,
       CAST((SELECT count(*) FROM s_precos q WHERE q.id_produto = g.id_produto AND q.preco_suspeito) AS BIGINT) AS cotacoes_suspeitas
FROM g_precos g WHERE g.possui_preco_suspeito
