-- Occurrences of each distinct word.
WITH words AS (SELECT unnest(list_filter(regexp_split_to_array(lower(translate(line, ',.?!;', '')), '[ \t\n\x0B\f\r]+'), lambda w: w <> '')) AS word FROM corpus_lines)
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM words
GROUP BY word
