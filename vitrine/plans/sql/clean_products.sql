SELECT * FROM s_produtos
