WITH wholes AS (
    SELECT conv_id,
        list([coalesce(role, ''), coalesce(text, '')] ORDER BY turn NULLS FIRST, coalesce(role, ''),
            sha256(coalesce(text, ''))) AS turns
    FROM conversations
    WHERE conv_id IS NOT NULL
    GROUP BY conv_id
),
nodes AS (
    SELECT turns[1:depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (len(turns) = depth), '')) AS ends_sha256
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM wholes)
    GROUP BY prefix, depth
),
branches AS (
    SELECT n.*, count(c.conv_id) AS n_children,
        (n.n_convs - 1) * len(regexp_extract_all(coalesce(n.prefix[-1][2], ''), '[^\x20\x09-\x0D]+')) AS saved
    FROM nodes n LEFT JOIN nodes c ON c.prefix[1:c.depth - 1] = n.prefix AND c.depth = n.depth + 1
    GROUP BY ALL
),
subtrees AS (
    SELECT prefix[1:above] AS prefix, count_if(n_children = 0)::BIGINT AS n_leaves, sum(saved)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS above FROM branches)
    GROUP BY 1
)
SELECT n.conv_id, n.depth, p.conv_id AS parent_conv_id, n.n_convs, n_children, n_leaves, saved_tokens, n.ends_sha256
FROM branches n
JOIN subtrees s ON s.prefix = n.prefix
LEFT JOIN nodes p ON p.prefix = n.prefix[1:n.depth - 1] AND p.depth = n.depth - 1
