-- The ten words of each file with the greatest count * ln(files / files with the word).
WITH words AS (SELECT source, unnest(list_filter(regexp_split_to_array(lower(translate(line, ',.?!;', '')), '[ \t\n\x0B\f\r]+'), lambda w: w <> '')) AS word FROM corpus_lines),
counts AS (SELECT source, word, count(*) AS n FROM words GROUP BY source, word),
spread AS (SELECT word, count(*) AS n_files FROM counts GROUP BY word),
scored AS (
  SELECT source, word, n, n_files,
         round(n * ln(CAST((SELECT count(DISTINCT source) FROM counts) AS DOUBLE) / n_files), 6) AS score
  FROM counts JOIN spread USING (word)
)
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY score DESC, word) AS BIGINT) AS rank,
       word, CAST(n AS BIGINT) AS count, CAST(n_files AS BIGINT) AS n_files, score
FROM scored
QUALIFY rank <= 10
