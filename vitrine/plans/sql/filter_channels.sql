SELECT * FROM g_temporais
