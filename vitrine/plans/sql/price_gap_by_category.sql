SELECT categoria,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) * 0.01 AS DECIMAL(10, 2)) AS diferenca_media_pct,
       CAST(produtos AS BIGINT) AS produtos
FROM (SELECT categoria, CAST(sum(diferenca_pct_vs_media * 100) AS HUGEINT) AS s,
             count(diferenca_pct_vs_media) AS n, count(*) AS produtos
      FROM g_precos GROUP BY categoria)
