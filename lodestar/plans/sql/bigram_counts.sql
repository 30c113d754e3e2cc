-- Occurrences of every pair of neighbouring words within a line.
WITH tokens AS (SELECT list_filter(regexp_split_to_array(lower(translate(line, ',.?!;', '')), '[ \t\n\x0B\f\r]+'), lambda w: w <> '') AS t FROM corpus_lines),
pairs AS (
  SELECT unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS bigram
  FROM tokens
  WHERE len(t) >= 2
)
SELECT bigram, CAST(count(*) AS BIGINT) AS count
FROM pairs
GROUP BY bigram

