WITH backed AS (
    SELECT created_month AS report_month, 'qualified' AS section, market FROM lead_rows WHERE qualified
    UNION
    SELECT created_month, 'sem_funnel', market FROM lead_rows WHERE qualified AND paid_search AND NOT brand
    UNION
    SELECT spend_month, 'sem_spend', market
    FROM spend_rows JOIN markets USING (spend_key)
    WHERE paid AND NOT brand AND NOT suspect
)
SELECT report_month, section, market, owner
FROM (SELECT * FROM markets, calendar, (VALUES ('qualified'), ('sem_funnel'), ('sem_spend')) s(section))
ANTI JOIN backed USING (report_month, section, market)
WHERE year(report_month) >= 2024
