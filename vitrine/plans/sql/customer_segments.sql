SELECT * FROM g_segmentos
