WITH themes AS (
    SELECT first_theme, count(DISTINCT email) AS people FROM lead_rows WHERE qualified AND first_theme IS NOT NULL GROUP BY ALL
)
SELECT rule_set, first_theme AS theme, count(DISTINCT m.rule_label) AS matched_labels,
    CASE matched_labels WHEN 0 THEN 'unmatched' WHEN 1 THEN 'clear' ELSE 'ambiguous' END AS outcome,
    arg_min(m.rule_label, m.rule_order) AS rule_label, people AS leads
FROM (SELECT * FROM themes, (SELECT DISTINCT rule_set FROM theme_rules))
LEFT JOIN theme_matches m USING (rule_set, first_theme)
GROUP BY rule_set, first_theme, people
