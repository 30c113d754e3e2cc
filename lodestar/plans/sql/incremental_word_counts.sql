-- Occurrences of each distinct word, counting a line that was delivered again only once.
WITH lines AS (SELECT DISTINCT source, line_no, line FROM corpus_lines),
words AS (SELECT unnest(list_filter(regexp_split_to_array(lower(translate(line, ',.?!;', '')), '[ \t\n\x0B\f\r]+'), lambda w: w <> '')) AS word FROM lines)
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM words
GROUP BY word
