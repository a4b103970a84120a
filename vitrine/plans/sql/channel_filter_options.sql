SELECT canal_venda, CAST(count(*) AS BIGINT) AS linhas FROM g_temporais GROUP BY canal_venda
