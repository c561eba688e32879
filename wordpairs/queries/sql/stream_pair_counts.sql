WITH {{main}}
SELECT decade, w1, w2, sum(occurrences)::BIGINT AS c12, count(*) AS n_records FROM clean GROUP BY ALL
