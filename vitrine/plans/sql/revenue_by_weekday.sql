SELECT dia_semana, any_value(dia_semana_num) AS dia_semana_num, CAST(sum(receita) AS DECIMAL(20, 2)) AS receita FROM g_temporais GROUP BY dia_semana
