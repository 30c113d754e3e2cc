-- The ten most frequent words, ties by word ascending.
WITH words AS (SELECT unnest(list_filter(regexp_split_to_array(lower(translate(line, ',.?!;', '')), '[ \t\n\x0B\f\r]+'), lambda w: w <> '')) AS word FROM corpus_lines),
counts AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS BIGINT) AS rank, word, CAST(n AS BIGINT) AS count
FROM counts
ORDER BY n DESC, word
LIMIT 10
