SELECT * FROM s_vendas
