SELECT * FROM s_precos
