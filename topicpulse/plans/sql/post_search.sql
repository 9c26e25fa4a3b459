-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH searches AS (SELECT unnest(['train delay', 'great coffee', 'rain umbrella']) AS search),
asked AS (SELECT search, unnest(string_split(search, ' ')) AS word FROM searches),
newest AS (
  SELECT post_id, list_filter(string_split(regexp_replace(lower(replace(text, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g'), ' '), lambda w: w <> '') AS words FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, poll_id DESC) AS rn
    FROM posts WHERE lang = 'en' AND text IS NOT NULL) WHERE rn = 1),
sizes AS (SELECT count(*) AS posts, avg(len(words)) AS mean_words FROM newest),
entries AS (
  SELECT post_id, word, count(*) AS times, any_value(n) AS words
  FROM (SELECT post_id, len(words) AS n, unnest(words) AS word FROM newest) WHERE word IN (SELECT word FROM asked) GROUP BY post_id, word),
holding AS (SELECT word, count(*) AS holding FROM entries GROUP BY word),
scored AS (
  SELECT search, post_id, round(sum(ln(1 + (posts - holding + 0.5) / (holding + 0.5)) * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * words / mean_words))), 6) AS score
  FROM asked JOIN entries USING (word) JOIN holding USING (word), sizes GROUP BY search, post_id)
SELECT search, rank::INTEGER AS rank, post_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY search ORDER BY score DESC, post_id) AS rank FROM scored) WHERE rank <= 20
