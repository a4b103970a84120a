SELECT * FROM s_clientes
