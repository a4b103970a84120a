SELECT s.id_cliente, s.nome_cliente, s.estado, s.regiao, c.data_cadastro
FROM g_segmentos s JOIN s_clientes c ON s.id_cliente = c.id_cliente
WHERE s.total_compras = 0
