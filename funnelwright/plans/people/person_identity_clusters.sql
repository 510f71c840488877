WITH RECURSIVE uses AS (
    SELECT DISTINCT normal_email AS address, lead_id FROM lead_rows WHERE normal_email IS NOT NULL
),
ties AS (
    SELECT DISTINCT a.address, b.address AS other FROM uses a JOIN uses b USING (lead_id)
),
reached(address, origin) AS (
    SELECT address, address FROM uses
    UNION
    SELECT other, origin FROM reached JOIN ties USING (address) WHERE other > origin
),
members AS (
    SELECT address, min(origin) AS person_address FROM reached GROUP BY ALL
)
SELECT address, person_address, person_addresses, person_records
FROM members
JOIN (
    SELECT person_address, count(DISTINCT address) AS person_addresses, count(DISTINCT lead_id) AS person_records
    FROM members JOIN uses USING (address)
    GROUP BY ALL
) USING (person_address)
