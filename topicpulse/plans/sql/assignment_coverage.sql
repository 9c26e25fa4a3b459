-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
WITH kw AS (
  SELECT DISTINCT unnest(string_split(query, ' OR ')) AS topic FROM keyword_queries WHERE query_id = 1),
records AS (
  SELECT DISTINCT topic, "partition", "offset" FROM topic_log WHERE topic IN (SELECT topic FROM kw))
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) FILTER (WHERE "partition" = 0 AND "offset" >= 1) AS read,
       count(*) - count(*) FILTER (WHERE "partition" = 0 AND "offset" >= 1) AS skipped
FROM records GROUP BY topic, "partition"
