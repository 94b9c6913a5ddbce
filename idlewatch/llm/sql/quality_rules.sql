WITH texts AS (
  SELECT doc_id, source, coalesce(text, '') AS body,
         regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
  FROM documents
), lines AS (
  SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'),
                               '[^\x20\x09-\x0D]+') AS normalised
  FROM (SELECT doc_id, source, unnest(string_split(body, chr(10))) AS line FROM texts)
  WHERE len(normalised) > 0
), judged_lines AS (
  SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalised)
            > greatest(4, 0.005 * count(DISTINCT doc_id) OVER (PARTITION BY source)) AS removed
  FROM lines
), line_figures AS (
  SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates,
         count(*) FILTER (removed) AS lost_lines,
         sum(len(normalised)) FILTER (removed) AS lost_words
  FROM judged_lines GROUP BY doc_id
), placed_words AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
  SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS gram
  FROM placed_words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated_windows AS (
  SELECT * FROM windows WHERE gram IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
), repeats AS (
  SELECT doc_id, count(DISTINCT covered) AS repeated
  FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS covered FROM repeated_windows) GROUP BY doc_id
), measured AS (
  SELECT doc_id, len(words) AS n_words,
         length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
         len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
         coalesce(duplicates, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
         n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
         coalesce(lost_lines, 0) AS n_removed_lines,
         coalesce(lost_words, 0)::BIGINT AS n_removed_words
  FROM texts LEFT JOIN line_figures USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT * EXCLUDE (n_removed_lines, n_removed_words),
       NOT base_failed AND n_words - n_removed_words >= greatest(25, 0.3::DOUBLE * n_words) AS kept,
       n_removed_lines, n_removed_words
FROM measured
