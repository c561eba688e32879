-- The main corpus, mined with the English stop list.
corpus AS (FROM bigram_lines),
{{records}},
{{stop_words}},
ngrams AS (FROM records),
stop AS (FROM english_stop),
{{clean}},
{{mining}},
yearly AS (SELECT w1, w2, year, decade, sum(occurrences)::BIGINT AS occurrences FROM clean GROUP BY ALL),
word_fates AS (
  SELECT *,
    CASE WHEN w1 IN (FROM stop) OR w2 IN (FROM stop) THEN 'stop_word'
         WHEN regexp_full_match(w1, '[a-zA-Z]+') AND regexp_full_match(w2, '[a-zA-Z]+') THEN 'clean'
         ELSE 'not_letters' END AS word_fate
  FROM judged_lines),
line_fates AS (SELECT *, coalesce(reason, word_fate) AS fate FROM word_fates),
word_totals AS (
  SELECT decade, word, sum(c1)::BIGINT AS c1, sum(c2)::BIGINT AS c2,
    count(*) FILTER (opens) AS n_followers, count(*) FILTER (NOT opens) AS n_leaders
  FROM (SELECT decade, w1 AS word, c12 AS c1, 0 AS c2, true AS opens FROM counts
        UNION ALL SELECT decade, w2, 0, c12, false FROM counts)
  GROUP BY ALL),
contexts AS (
  SELECT decade, w1 AS word, 'right ' || w2 AS context, npmi, selected FROM tested WHERE npmi > 0
  UNION ALL SELECT decade, w2, 'left ' || w1, npmi, selected FROM tested WHERE npmi > 0)
