-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH posts1 AS (
  SELECT author, text, created_at::DATE AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, poll_id DESC) AS rn
    FROM posts WHERE lang = 'en' AND text IS NOT NULL) WHERE rn = 1 AND author IS NOT NULL),
used AS (
  SELECT DISTINCT day, author, regexp_replace(lower(replace(token, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') AS word
  FROM (SELECT day, author, unnest(string_split(text, ' ')) AS token FROM posts1) WHERE token <> ''),
counts AS (SELECT day, word, count(*) AS accounts FROM used GROUP BY ALL),
active AS (SELECT day, count(DISTINCT author) AS d FROM posts1 GROUP BY day),
days AS (SELECT a.day, a.d, sum(b.d) AS b FROM active a JOIN active b ON b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY ALL),
priors AS (
  SELECT a.day, a.word, a.accounts, coalesce(sum(b.accounts), 0)::BIGINT AS before
  FROM counts a LEFT JOIN counts b ON b.word = a.word AND b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY ALL),
scored AS (
  SELECT day, word, accounts, before, (accounts - before * d / b) / sqrt(before * d / b + 1) AS score FROM priors JOIN days USING (day))
SELECT day, rank::INTEGER AS rank, word, accounts, before, score
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC, word) AS rank FROM scored) WHERE rank <= 20
