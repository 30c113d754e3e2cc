-- Every corpus line once per row, repeated rows included.
SELECT line FROM corpus_lines
