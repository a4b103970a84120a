SELECT * FROM g_produtos
