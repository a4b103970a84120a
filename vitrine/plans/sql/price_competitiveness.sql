SELECT * FROM g_precos
