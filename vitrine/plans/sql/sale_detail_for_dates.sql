SELECT * FROM g_detalhe
