WITH {{main}},
{{pages}},
entries AS (
  SELECT book_id, w1, w2, count(*) AS n_hits, list_sort(list_distinct(list(page_no))) AS page_nos
  FROM places SEMI JOIN collocations USING (decade, w1, w2) JOIN book_pages USING (page_id, book_id) GROUP BY ALL),
weighed AS (
  SELECT *, count(*) OVER (PARTITION BY w1, w2) AS n_books,
    n_hits * ln((SELECT count(DISTINCT book_id) FROM dated_pages) / n_books) AS weight
  FROM entries)
SELECT book_id, (row_number() OVER (PARTITION BY book_id ORDER BY round(weight, 9) DESC, w1, w2))::INTEGER AS rank,
  w1, w2, n_hits, n_books, weight, page_nos
FROM weighed QUALIFY rank <= 10
