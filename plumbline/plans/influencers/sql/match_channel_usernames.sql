-- `levenshtein` counts bytes, so one edit of a code point is spelled out position by position.
WITH names AS (
    SELECT DISTINCT side, username, translate(
        username, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ@_. ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS plain
    FROM (
        SELECT 'post' AS side, username FROM influencer_instagram
        UNION ALL
        SELECT 'channel', username FROM influencer_youtube
    )
    WHERE length(plain) >= 5
),
near AS MATERIALIZED (
    SELECT p.username AS post_username, c.username AS channel_username, p.plain AS a, c.plain AS b
    FROM names p JOIN names c
        ON left(p.plain, 2) = left(c.plain, 2) OR right(p.plain, 2) = right(c.plain, 2)
    WHERE p.side = 'post' AND c.side = 'channel' AND p.username <> c.username
        AND abs(length(p.plain) - length(c.plain)) <= 1
)
SELECT DISTINCT post_username, channel_username, (a <> b)::INTEGER AS edit_distance
FROM (SELECT *, unnest(range(length(a) + 1)) AS same FROM near)
WHERE left(a, same) = left(b, same) AND (
    substr(a, same + 2) = substr(b, same + 2)
    OR substr(a, same + 1) = substr(b, same + 2)
    OR substr(a, same + 2) = substr(b, same + 1)
)
