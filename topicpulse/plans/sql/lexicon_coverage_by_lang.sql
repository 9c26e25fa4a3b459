-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH posts1 AS (
  SELECT post_id, lang, text FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, poll_id DESC) AS rn
    FROM posts WHERE lang IS NOT NULL AND text IS NOT NULL) WHERE rn = 1),
entries AS (
  SELECT list_name, line AS word, CASE WHEN list_name = 'positive' THEN 1 ELSE -1 END AS polarity
  FROM word_lists WHERE line <> '' AND list_name IN ('positive', 'negative')),
lexicon AS (SELECT word, min(polarity)::INTEGER AS polarity FROM entries GROUP BY word),
toks AS (SELECT post_id, unnest(string_split(text, ' ')) AS token FROM posts1),
per_post AS (
  SELECT p.post_id, p.lang,
         count(t.token) FILTER (WHERE t.token <> '') AS tokens,
         count(l.word) FILTER (WHERE l.polarity = 1) AS pos,
         count(l.word) FILTER (WHERE l.polarity = -1) AS neg
  FROM posts1 p
  LEFT JOIN toks t USING (post_id)
  LEFT JOIN lexicon l ON regexp_replace(lower(replace(t.token, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') = l.word
  GROUP BY p.post_id, p.lang)
SELECT lang, count(*) AS posts, sum(tokens)::BIGINT AS tokens, sum(pos)::BIGINT AS pos, sum(neg)::BIGINT AS neg,
       (sum(pos) + sum(neg))::DOUBLE / NULLIF(sum(tokens), 0) AS hit_share
FROM per_post GROUP BY lang
