SELECT categoria, classificacao_preco, CAST(count(*) AS BIGINT) AS produtos FROM g_precos GROUP BY ALL
