SELECT data, receita,
       CASE WHEN n >= 4 THEN esperado END AS esperado,
       CASE WHEN n >= 4 THEN desvio END AS desvio,
       CASE WHEN n < 4 OR n IS NULL THEN NULL
            WHEN receita - esperado > 6 * desvio THEN 'PICO'
            WHEN esperado - receita > 6 * desvio THEN 'QUEDA'
            ELSE 'NORMAL' END AS situacao
FROM (
    SELECT d.data, any_value(d.receita) AS receita, any_value(m.esperado) AS esperado, count(o.data) AS n,
           median(abs(CAST(o.receita AS DECIMAL(20, 4)) - m.esperado)) AS desvio
    FROM dias d
    LEFT JOIN dias o ON o.data <> d.data AND abs(o.data - d.data) <= 42 AND dayofweek(o.data) = dayofweek(d.data)
    LEFT JOIN (
        SELECT a.data, median(CAST(b.receita AS DECIMAL(20, 4))) AS esperado
        FROM dias a
        JOIN dias b ON b.data <> a.data AND abs(b.data - a.data) <= 42 AND dayofweek(b.data) = dayofweek(a.data)
        GROUP BY a.data
    ) m ON m.data = d.data
    GROUP BY d.data
)
