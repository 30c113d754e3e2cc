-- Mean code points per word occurrence.
WITH words AS (SELECT unnest(list_filter(regexp_split_to_array(lower(translate(line, ',.?!;', '')), '[ \t\n\x0B\f\r]+'), lambda w: w <> '')) AS word FROM corpus_lines)
SELECT CAST(sum(length(word)) AS DOUBLE) / nullif(count(*), 0) AS avg_length
FROM words
