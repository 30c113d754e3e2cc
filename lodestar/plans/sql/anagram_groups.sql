-- Signatures (sorted code points) shared by at least two word occurrences.
WITH words AS (SELECT unnest(list_filter(regexp_split_to_array(lower(translate(line, ',.?!;', '')), '[ \t\n\x0B\f\r]+'), lambda w: w <> '')) AS word FROM corpus_lines),
counts AS (SELECT word, count(*) AS n FROM words GROUP BY word),
signed AS (SELECT array_to_string(list_sort(string_split(word, '')), '') AS signature, word, n FROM counts)
SELECT signature, CAST(sum(n) AS BIGINT) AS n_occurrences, CAST(count(*) AS BIGINT) AS n_distinct,
       list(struct_pack(word := word, n := CAST(n AS BIGINT)) ORDER BY word) AS members
FROM signed
GROUP BY signature
HAVING sum(n) >= 2
