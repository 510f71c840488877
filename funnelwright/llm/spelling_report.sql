WITH vocabulary AS (
    SELECT word, count(*) AS n
    FROM (
        SELECT translate(unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
        FROM documents
    )
    GROUP BY word
    HAVING length(word) >= 5 AND n >= 3
),
shortened AS (
    SELECT word, n, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT *, unnest(range(length(word))) AS place FROM vocabulary)
),
pairs AS (
    SELECT a.word, b.word AS near, b.n AS near_n FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT a.word, b.word, b.n FROM shortened a JOIN vocabulary b ON b.word = a.rest
    UNION SELECT b.word, a.word, a.n FROM shortened a JOIN vocabulary b ON b.word = a.rest
),
forms AS (
    SELECT word, n, count(near) AS n_near,
        CASE WHEN max(near_n) >= 2 * n THEN first(near ORDER BY near_n DESC, near) END AS form,
        CASE WHEN max(near_n) >= 2 * n THEN max(near_n) END AS form_n
    FROM vocabulary LEFT JOIN pairs USING (word)
    GROUP BY word, n
)
SELECT word, form, root, n, n_near, form_n
FROM forms JOIN (
    WITH RECURSIVE followed(word, root, onward) AS (
        SELECT word, word, form FROM forms
        UNION ALL SELECT w.word, f.word, f.form FROM followed w JOIN forms f ON f.word = w.onward
    )
    SELECT word, root FROM followed WHERE onward IS NULL
) USING (word)
