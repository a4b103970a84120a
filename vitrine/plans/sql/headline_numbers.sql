SELECT
    (SELECT CAST(coalesce(sum(receita), 0) AS DECIMAL(20, 2)) FROM s_vendas) AS receita_total,
    (SELECT CAST(count(*) AS BIGINT) FROM s_vendas) AS total_vendas,
    (SELECT CAST(count(*) FILTER (WHERE canal_venda = 'ecommerce') AS BIGINT) FROM s_vendas) AS vendas_ecommerce,
    (SELECT CAST(count(*) FILTER (WHERE canal_venda = 'loja_fisica') AS BIGINT) FROM s_vendas) AS vendas_loja_fisica,
    (SELECT CAST(count(*) AS BIGINT) FROM g_segmentos) AS clientes,
    (SELECT CAST(count(*) FILTER (WHERE segmento_cliente = 'VIP') AS BIGINT) FROM g_segmentos) AS vip,
    (SELECT CAST(count(*) FILTER (WHERE segmento_cliente = 'TOP_TIER') AS BIGINT) FROM g_segmentos) AS top_tier,
    (SELECT CAST(count(*) FILTER (WHERE segmento_cliente = 'REGULAR') AS BIGINT) FROM g_segmentos) AS regular,
    (SELECT nome_cliente FROM g_segmentos WHERE ranking_receita = 1) AS maior_cliente,
    (SELECT estado FROM g_segmentos WHERE ranking_receita = 1) AS maior_cliente_estado,
    (SELECT receita FROM g_segmentos WHERE ranking_receita = 1) AS maior_cliente_receita,
    (SELECT CAST(count(*) AS BIGINT) FROM g_precos) AS produtos_com_preco,
    (SELECT CAST(count(*) FILTER (WHERE classificacao_preco = 'MAIS_CARO_QUE_TODOS') AS BIGINT) FROM g_precos) AS mais_caros,
    (SELECT CAST(count(*) FILTER (WHERE classificacao_preco = 'MAIS_BARATO_QUE_TODOS') AS BIGINT) FROM g_precos) AS mais_baratos,
    (SELECT CAST(count(*) FILTER (WHERE classificacao_preco = 'ACIMA_DA_MEDIA') AS BIGINT) FROM g_precos) AS acima_media,
    (SELECT CAST(count(*) FILTER (WHERE classificacao_preco = 'ABAIXO_DA_MEDIA') AS BIGINT) FROM g_precos) AS abaixo_media,
    (SELECT CAST(count(*) FILTER (WHERE classificacao_preco = 'NA_MEDIA') AS BIGINT) FROM g_precos) AS na_media,
    (SELECT CAST(count(*) FILTER (WHERE possui_preco_suspeito) AS BIGINT) FROM g_precos) AS preco_suspeito,
    (SELECT min(data) FROM s_vendas) AS data_inicio,
    (SELECT max(data) FROM s_vendas) AS data_fim
