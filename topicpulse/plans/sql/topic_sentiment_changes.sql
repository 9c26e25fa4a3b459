-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
-- A row of posts changes the totals if no earlier poll brought a copy that was fetched later.
WITH kw AS (SELECT position, topic FROM (
  SELECT query_id, i::INTEGER AS position, parts[i + 1] AS topic
  FROM (SELECT query_id, string_split(query, ' OR ') AS parts FROM keyword_queries), LATERAL (SELECT unnest(range(len(parts))) AS i)) WHERE query_id = 1),
lexicon AS (
  SELECT line AS word, min(CASE WHEN list_name = 'positive' THEN 1 ELSE -1 END) AS polarity
  FROM word_lists WHERE line <> '' AND list_name IN ('positive', 'negative') GROUP BY line),
fetches AS (
  SELECT DISTINCT post_id, poll_id, fetched_at, regexp_replace(lower(replace(text, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') AS text
  FROM posts WHERE lang = 'en' AND text IS NOT NULL),
newest AS (
  SELECT * FROM (SELECT *, max(fetched_at) OVER (PARTITION BY post_id ORDER BY poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM fetches)
  WHERE before IS NULL OR fetched_at >= before),
tokens AS (SELECT post_id, poll_id, unnest(string_split(text, ' ')) AS word FROM newest),
hits AS (
  SELECT post_id, poll_id, count(*) FILTER (WHERE polarity = 1) AS pos, count(*) FILTER (WHERE polarity = -1) AS neg
  FROM tokens JOIN lexicon USING (word) GROUP BY ALL),
scored AS (
  SELECT post_id, poll_id, text, coalesce(pos, 0) AS pos, coalesce(neg, 0) AS neg,
         lead(poll_id) OVER (PARTITION BY post_id ORDER BY poll_id) AS replaced_by
  FROM newest LEFT JOIN hits USING (post_id, poll_id)),
copies AS (SELECT * FROM scored JOIN kw ON contains(text, topic)),
signed AS (
  SELECT poll_id, topic, 1 AS copies, pos, neg FROM copies
  UNION ALL SELECT replaced_by, topic, -1, -pos, -neg FROM copies WHERE replaced_by IS NOT NULL)
SELECT poll_id, topic, sum(copies)::BIGINT AS copies, sum(pos)::BIGINT AS pos, sum(neg)::BIGINT AS neg
FROM signed GROUP BY ALL HAVING sum(copies) <> 0 OR sum(pos) <> 0 OR sum(neg) <> 0
