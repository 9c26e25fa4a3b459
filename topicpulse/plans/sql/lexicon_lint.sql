-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH lines AS (SELECT list_name, line_no, line FROM word_lists WHERE list_name IN ('positive', 'negative')),
firsts AS (SELECT list_name, line, min(line_no) AS first_no FROM lines GROUP BY ALL),
flags AS (
  SELECT l.list_name, l.line_no, l.line,
    [CASE WHEN l.line = '' THEN 'empty' END,
     CASE WHEN l.line <> regexp_replace(lower(replace(l.line, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') THEN 'upper' END,
     CASE WHEN regexp_matches(l.line, '[ \t\r]') THEN 'space' END,
     CASE WHEN l.line_no > f.first_no THEN 'repeat' END,
     CASE WHEN l.line <> '' AND EXISTS (SELECT 1 FROM lines o WHERE o.list_name <> l.list_name AND o.line = l.line) THEN 'both' END] AS issues
  FROM lines l JOIN firsts f USING (list_name, line))
SELECT list_name, line_no, line, issue FROM (SELECT list_name, line_no, line, unnest(issues) AS issue FROM flags) WHERE issue IS NOT NULL
