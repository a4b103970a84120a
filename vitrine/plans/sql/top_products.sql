SELECT id_produto, nome_produto, categoria, marca, total_vendas, itens_vendidos, receita, ticket_medio, ranking_receita
FROM g_produtos WHERE ranking_receita <= 15
