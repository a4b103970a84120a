SELECT * FROM vendas
