SELECT id_cliente, nome_cliente, estado, regiao, segmento_cliente, total_compras, receita, ranking_receita
FROM g_segmentos WHERE ranking_receita <= 10
