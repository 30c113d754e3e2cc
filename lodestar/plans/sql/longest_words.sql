-- The ten longest distinct words by code points, ties by word ascending.
WITH words AS (SELECT unnest(list_filter(regexp_split_to_array(lower(translate(line, ',.?!;', '')), '[ \t\n\x0B\f\r]+'), lambda w: w <> '')) AS word FROM corpus_lines),
vocabulary AS (SELECT DISTINCT word FROM words)
SELECT CAST(row_number() OVER (ORDER BY length(word) DESC, word) AS BIGINT) AS rank, word,
       CAST(length(word) AS BIGINT) AS length
FROM vocabulary
ORDER BY length(word) DESC, word
LIMIT 10
