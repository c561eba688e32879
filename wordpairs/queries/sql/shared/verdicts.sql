-- The majority verdict on each judged pair.
verdicts AS (
  SELECT decade, w1, w2, count(*) FILTER (upper(trim(label, ' ')) = 'GOOD') AS n_for,
    count(*) FILTER (upper(trim(label, ' ')) = 'BAD') AS n_against,
    CASE WHEN n_for > n_against THEN 'GOOD' ELSE 'BAD' END AS verdict
  FROM pair_reviews GROUP BY decade, w1, w2 HAVING n_for <> n_against)
