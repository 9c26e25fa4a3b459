-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH RECURSIVE posts1 AS (
  SELECT post_id, author, text, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, poll_id DESC) AS rn
    FROM posts WHERE lang = 'en' AND text IS NOT NULL) WHERE rn = 1),
kw AS (
  SELECT i::INTEGER AS position, parts[i + 1] AS topic
  FROM (SELECT string_split(query, ' OR ') AS parts FROM keyword_queries WHERE query_id = 1), LATERAL (SELECT unnest(range(len(parts))) AS i)),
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
  FROM posts1 p LEFT JOIN hits h USING (post_id) GROUP BY p.post_id),
routed AS (
  SELECT k.topic, k.position AS kpos, p.post_id, p.author, p.text, p.created_at FROM posts1 p JOIN kw k ON contains(regexp_replace(lower(replace(p.text, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g'), k.topic)),
copies AS (SELECT r.*, s.pos, s.neg FROM routed r JOIN scores s USING (post_id)),
ties AS (
  SELECT post_id AS a, target_id AS b FROM post_links WHERE kind = 'repost' AND post_id <> target_id
  UNION SELECT target_id, post_id FROM post_links WHERE kind = 'repost' AND post_id <> target_id),
reach AS (SELECT a AS id, b AS other FROM ties UNION SELECT r.id, t.b FROM reach r JOIN ties t ON r.other = t.a),
grouped AS (SELECT id, min(other) AS group_id FROM reach GROUP BY id),
counted AS (
  SELECT c.topic, c.kpos, count(*) AS copies, arg_min(c.pos, c.post_id) AS pos, arg_min(c.neg, c.post_id) AS neg
  FROM copies c LEFT JOIN grouped g ON g.id = c.post_id GROUP BY c.topic, c.kpos, coalesce(g.group_id, c.post_id))
SELECT topic, sum(copies)::BIGINT AS copies, count(*) AS originals, sum(pos)::BIGINT AS pos, sum(neg)::BIGINT AS neg
FROM counted GROUP BY topic
