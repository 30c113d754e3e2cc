-- Every cleaned lowercase word occurrence of the corpus.
SELECT unnest(list_filter(regexp_split_to_array(lower(translate(line, ',.?!;', '')), '[ \t\n\x0B\f\r]+'), lambda w: w <> '')) AS word
FROM corpus_lines
