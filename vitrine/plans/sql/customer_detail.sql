SELECT ranking_receita, id_cliente, nome_cliente, estado, nome_estado, regiao, segmento_cliente, total_compras,
       receita, ticket_medio, primeira_compra, ultima_compra
FROM g_segmentos ORDER BY ranking_receita
