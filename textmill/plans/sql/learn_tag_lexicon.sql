-- Token and suffix counts of the aligned training sentences.
WITH gold AS (
    SELECT tokens[i] AS token, tags[i] AS tag
    FROM tagged_sentences, range(1, len(tokens) + 1) AS r(i)
    WHERE split = 'train' AND tags IS NOT NULL AND len(tags) = len(tokens)
),
suffixes AS (
    SELECT lower(token[-k:]) AS key, tag FROM gold, range(1, 4) AS s(k) WHERE length(token) >= 4
)
SELECT 'token' AS kind, token AS key, tag, count(*) AS freq FROM gold GROUP BY token, tag
UNION ALL
SELECT 'suffix' AS kind, key, tag, count(*) AS freq FROM suffixes GROUP BY key, tag
