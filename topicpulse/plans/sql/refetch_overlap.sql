-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH pp AS (SELECT p.poll_id, s.query_id, s.started_at, p.post_id, count(*) AS n FROM posts p JOIN search_polls s USING (poll_id) GROUP BY ALL),
firsts AS (SELECT post_id, min((started_at, poll_id)) AS f FROM pp GROUP BY post_id)
SELECT poll_id, query_id, sum(n)::BIGINT AS "rows", count(*) AS distinct_posts, count(*) FILTER (WHERE (started_at, poll_id) > f) AS seen_before
FROM pp JOIN firsts USING (post_id) GROUP BY ALL
