-- Word occurrences and distinct words per length in code points, shortest first.
WITH words AS (SELECT unnest(list_filter(regexp_split_to_array(lower(translate(line, ',.?!;', '')), '[ \t\n\x0B\f\r]+'), lambda w: w <> '')) AS word FROM corpus_lines)
SELECT CAST(length(word) AS BIGINT) AS length,
       CAST(count(*) AS BIGINT) AS n_occurrences,
       CAST(count(DISTINCT word) AS BIGINT) AS n_distinct
FROM words
GROUP BY length(word)
ORDER BY length(word)
