WITH {{pages}}
SELECT w1, w2, year, count(*) AS occurrences, count(DISTINCT page_id) AS n_pages, count(DISTINCT book_id) AS n_books
FROM places GROUP BY ALL
