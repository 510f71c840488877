SELECT market, traffic_group, count(*) AS conversions, quantile_disc(lag_days, 0.5) AS lag_p50,
    quantile_disc(lag_days, 0.75) AS lag_p75, quantile_disc(lag_days, 0.9) AS lag_p90
FROM latest_leads
WHERE qualified AND market IS NOT NULL AND lag_days IS NOT NULL
GROUP BY ALL
