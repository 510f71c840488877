WITH months AS (
    SELECT market, source_name AS engine, product, spend_month, sum(cost_usd) AS cost, sum(credited_leads) AS credited
    FROM spend_rows JOIN markets USING (spend_key)
    WHERE paid AND NOT brand AND all_leads AND NOT suspect AND spend_month IS NOT NULL AND product IS NOT NULL
    GROUP BY ALL
)
SELECT market, engine, product, count(*) AS points,
    regr_slope(ln(credited), ln(cost)) AS elasticity,
    regr_intercept(ln(credited), ln(cost)) AS intercept,
    if(count(DISTINCT credited) > 1, regr_r2(ln(credited), ln(cost)), NULL) AS r_squared
FROM months
WHERE cost > 0 AND credited > 0
GROUP BY ALL
HAVING count(*) >= 6 AND count(DISTINCT cost) >= 2
