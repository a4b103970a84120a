SELECT coalesce(grupo, 'todas') AS categoria, produtos,
       CASE WHEN produtos >= 3 AND varia THEN efeito END AS efeito,
       CASE WHEN produtos >= 3 AND varia THEN intercepto END AS intercepto,
       CASE WHEN produtos >= 3 AND varia THEN sqrt(greatest(residuo, 0) / (produtos - 2) / espalhamento) END AS erro_padrao
FROM (
    SELECT grupo, count(*) AS produtos, min(x) < max(x) AS varia,
           regr_slope(y, x) AS efeito, regr_intercept(y, x) AS intercepto, regr_sxx(y, x) AS espalhamento,
           regr_syy(y, x) - regr_sxy(y, x) * regr_sxy(y, x) / nullif(regr_sxx(y, x), 0) AS residuo
    FROM (
        SELECT coalesce(categoria, 'Não cadastrado') AS grupo,
               CAST(diferenca_pct_vs_media AS DOUBLE) AS x, CAST(itens_vendidos AS DOUBLE) AS y
        FROM g_precos
        WHERE diferenca_pct_vs_media IS NOT NULL AND itens_vendidos IS NOT NULL
    )
    GROUP BY GROUPING SETS ((grupo), ())
)
