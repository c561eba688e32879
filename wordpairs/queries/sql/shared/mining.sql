-- From `clean` to `collocations`. Any grouping can stand in the column `decade`.
counts AS (SELECT decade, w1, w2, sum(occurrences)::BIGINT AS c12 FROM clean GROUP BY ALL),
totals AS (
  SELECT *, (sum(c12) OVER (PARTITION BY decade))::BIGINT AS n,
    (sum(c12) OVER (PARTITION BY decade, w1))::BIGINT AS c1,
    (sum(c12) OVER (PARTITION BY decade, w2))::BIGINT AS c2
  FROM counts),
explained AS (
  SELECT *, c12 / nullif(n, 0) AS p,
    ln(nullif(c12, 0)::HUGEINT * n / (c1::HUGEINT * c2)) AS pmi,
    pmi / nullif(ln(n / nullif(c12, 0)), 0) AS npmi,
    CASE WHEN c12 = 0 THEN 'zero'
         WHEN c12 = 1 THEN 'singleton'
         WHEN c12 = c1 AND c12 = c2 THEN 'exclusive'
         WHEN c12::HUGEINT * n = c1::HUGEINT * c2 THEN 'independent'
         ELSE 'scored' END AS fate
  FROM totals),
scores AS (
  SELECT *, sum(npmi) OVER (PARTITION BY decade) AS npmi_sum,
    row_number() OVER (PARTITION BY decade ORDER BY round(npmi, 9) DESC, w1, w2) AS score_rank
  FROM explained WHERE fate = 'scored'),
tested AS (
  SELECT *, npmi / nullif(npmi_sum, 0) AS rel_npmi, npmi >= 0.5 - 1e-12 AS passes_absolute,
    coalesce(rel_npmi >= 0.0005, npmi > 0) AS passes_relative, passes_absolute OR passes_relative AS selected
  FROM scores),
collocations AS (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY score_rank) AS rank FROM tested WHERE selected)
