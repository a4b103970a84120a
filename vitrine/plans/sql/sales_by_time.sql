SELECT data, dia_semana, dia_semana_num, hora, canal_venda, total_vendas, itens_vendidos, receita, clientes_unicos FROM g_temporais
