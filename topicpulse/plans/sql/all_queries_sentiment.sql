-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH qposts AS (
  SELECT query_id, post_id, text FROM (
    SELECT s.query_id, p.*, row_number() OVER (PARTITION BY s.query_id, p.post_id ORDER BY p.fetched_at DESC, p.poll_id DESC) AS rn
    FROM posts p JOIN search_polls s USING (poll_id) WHERE p.lang = 'en' AND p.text IS NOT NULL) WHERE rn = 1),
posts1 AS (SELECT DISTINCT hash(post_id, text) AS post_id, text FROM qposts),
kwall AS (
  SELECT query_id, i::INTEGER AS position, parts[i + 1] AS topic
  FROM (SELECT query_id, string_split(query, ' OR ') AS parts FROM keyword_queries), LATERAL (SELECT unnest(range(len(parts))) AS i)),
entries AS (
  SELECT list_name, line AS word, CASE WHEN list_name = 'positive' THEN 1 ELSE -1 END AS polarity
  FROM word_lists WHERE line <> '' AND list_name IN ('positive', 'negative')),
lexicon AS (SELECT word, min(polarity)::INTEGER AS polarity FROM entries GROUP BY word),
toks AS (
  SELECT post_id, unnest(range(len(parts)))::INTEGER AS position, unnest(parts) AS token
  FROM (SELECT post_id, string_split(text, ' ') AS parts FROM posts1)),
hits AS (
  SELECT t.post_id, t.position, t.token, l.word, l.polarity FROM toks t JOIN lexicon l ON regexp_replace(lower(replace(t.token, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') = l.word),
scores AS (
  SELECT p.post_id,
         count(h.word) FILTER (WHERE h.polarity = 1) AS pos,
         count(h.word) FILTER (WHERE h.polarity = -1) AS neg,
         coalesce(string_agg(h.token, ' ' ORDER BY h.position), '') AS words
  FROM posts1 p LEFT JOIN hits h USING (post_id) GROUP BY p.post_id)
SELECT q.query_id, k.topic, count(*) AS copies, sum(s.pos)::BIGINT AS pos, sum(s.neg)::BIGINT AS neg
FROM qposts q JOIN kwall k ON k.query_id = q.query_id AND contains(regexp_replace(lower(replace(q.text, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g'), k.topic) JOIN scores s ON s.post_id = hash(q.post_id, q.text)
GROUP BY ALL
