SELECT CAST(count(*) AS BIGINT) AS produtos_analisados,
       CAST(count(*) FILTER (WHERE classificacao_preco = 'MAIS_CARO_QUE_TODOS') AS BIGINT) AS mais_caros_que_todos,
       CAST(count(*) FILTER (WHERE classificacao_preco = 'MAIS_BARATO_QUE_TODOS') AS BIGINT) AS mais_baratos_que_todos,
       CAST(count(*) FILTER (WHERE possui_preco_suspeito) AS BIGINT) AS com_preco_suspeito
FROM g_precos
