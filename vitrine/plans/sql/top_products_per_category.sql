SELECT categoria, ranking_na_categoria, id_produto, nome_produto, marca, total_vendas, receita
FROM g_produtos WHERE ranking_na_categoria <= 3
