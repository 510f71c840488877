WITH holders AS (
    SELECT *, count(*) OVER (PARTITION BY period, product_code) AS people
    FROM (
        SELECT DISTINCT period, clean_email, product_code, family
        FROM lead_rows JOIN product_families ON product_code = lower(product)
        WHERE qualified AND period IS NOT NULL AND clean_email IS NOT NULL
    )
)
SELECT period, a.product_code AS product_a, b.product_code AS product_b, a.people AS people_a, b.people AS people_b,
    count(*) AS shared_people, count(*) / (a.people + b.people - count(*)) AS jaccard, a.family = b.family AS same_family
FROM holders a JOIN holders b USING (period, clean_email)
WHERE a.product_code < b.product_code
GROUP BY period, a.product_code, b.product_code, a.people, b.people, a.family, b.family
