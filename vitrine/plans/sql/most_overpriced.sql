SELECT CAST(row_number() OVER (ORDER BY diferenca_pct_vs_media DESC, id_produto) AS INTEGER) AS posicao,
       id_produto, nome_produto, categoria, nosso_preco, preco_medio_concorrentes, preco_minimo_concorrentes,
       diferenca_pct_vs_media, classificacao_preco
FROM g_precos WHERE diferenca_pct_vs_media > 0
ORDER BY diferenca_pct_vs_media DESC, id_produto
LIMIT 20
