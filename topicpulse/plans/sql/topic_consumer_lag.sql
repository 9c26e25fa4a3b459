-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
WITH latest AS (
  SELECT topic, "partition", arg_max(next_offset, committed_at) AS next_offset, max(committed_at) AS committed_at
  FROM consumer_commits WHERE consumer = 'sentiment-sink' GROUP BY ALL),
offsets AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log)
SELECT o.topic, o."partition", max("offset") AS newest_offset, any_value(next_offset) AS next_offset, any_value(committed_at) AS committed_at,
  max("offset") + 1 - any_value(next_offset) AS lag, count(*) FILTER (WHERE next_offset IS NULL OR "offset" >= next_offset) AS unread
FROM offsets o LEFT JOIN latest l ON o.topic = l.topic AND o."partition" = l."partition" GROUP BY o.topic, o."partition"
