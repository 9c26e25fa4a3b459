-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
WITH posts1 AS (
  SELECT post_id, author, text FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, poll_id DESC) AS rn
    FROM posts WHERE lang = 'en' AND text IS NOT NULL) WHERE rn = 1),
per_text AS (SELECT author, text, count(*) AS n FROM posts1 WHERE author IS NOT NULL GROUP BY ALL)
SELECT author, sum(n)::BIGINT AS posts, count(*) AS texts, max(n) AS top_text_posts, max(n) / sum(n)::DOUBLE AS share FROM per_text GROUP BY author
