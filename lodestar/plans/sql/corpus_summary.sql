-- Line, word and character totals of the corpus.
WITH tokens AS (SELECT list_filter(regexp_split_to_array(lower(translate(line, ',.?!;', '')), '[ \t\n\x0B\f\r]+'), lambda w: w <> '') AS t FROM corpus_lines),
words AS (SELECT unnest(t) AS word FROM tokens)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM tokens) AS n_lines,
  (SELECT CAST(count(*) AS BIGINT) FROM tokens WHERE len(t) = 0) AS n_lines_without_words,
  (SELECT CAST(count(*) AS BIGINT) FROM words) AS n_words,
  (SELECT CAST(count(DISTINCT word) AS BIGINT) FROM words) AS n_distinct_words,
  (SELECT CAST(coalesce(sum(length(word)), 0) AS BIGINT) FROM words) AS n_code_points,
  (SELECT CAST(sum(length(word)) AS DOUBLE) / nullif(count(*), 0) FROM words) AS avg_word_length
