WITH {{main}},
links AS (SELECT decade, w1 AS word, w2 AS other FROM collocations UNION SELECT decade, w2, w1 FROM collocations),
families AS (
  WITH RECURSIVE smallest(decade, word, family) USING KEY (decade, word) AS (
    SELECT DISTINCT decade, word, word FROM links
    UNION ALL
    SELECT l.decade, l.other, min(changed.family)
    FROM smallest AS changed
    JOIN links AS l ON l.decade = changed.decade AND l.word = changed.word
    JOIN recurring.smallest AS known ON known.decade = l.decade AND known.word = l.other
    WHERE changed.family < known.family
    GROUP BY l.decade, l.other)
  FROM smallest)
SELECT decade, word, family, count(*) OVER (PARTITION BY decade, family) AS family_size FROM families
