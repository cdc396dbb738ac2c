-- One reading per word form: lowest rank, then smaller pos, then smaller lemma.
SELECT form, arg_min(pos, (rank, pos, lemma)) AS pos, arg_min(lemma, (rank, pos, lemma)) AS lemma
FROM lemma_forms GROUP BY form
