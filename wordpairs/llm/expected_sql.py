"""Independent DuckDB SQL reference implementations of the queries, or of their exactly specified columns."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_WORDS_SQL = _WORDS_SQL.replace(
    "text", f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
)

REPEATED_PASSAGE_REMOVAL_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS start,
        unnest([array_to_string(words[first_word : first_word + 34], ' ') FOR first_word IN range(1, len(words) - 33)])
            AS spelt
    FROM docs
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY spelt) > 1),
covered AS (SELECT doc_id, unnest(range(start, start + 35)) AS place FROM repeated),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS spelt
    FROM places ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(spelt, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_LOWER_CASE_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[start : start + 2], ' ') FOR start IN range(1, greatest(len(words) - 1, 2))])
            AS shingle
    FROM docs WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, other, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, min(other) = doc_id AS kept
FROM reached GROUP BY doc_id
"""

BASE_QUALITY_COUNTS_SQL = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
        unnest([words[first_word : first_word + 7] FOR first_word IN range(1, len(words) - 6)]) AS run
    FROM docs
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)
"""

FILTER_INTERACTIONS_SQL = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS whole, {_WORDS_SQL} AS words FROM documents
),
judged AS (
    SELECT part, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
        [letter FOR letter IN [
            IF(len(words) < 100, 'A', NULL),
            IF(100 * len(list_distinct(words)) < 80 * len(words), 'B', NULL),
            IF(100 * len(regexp_extract_all(whole, '[A-Z]')) > 10 * length(whole), 'C', NULL),
            IF(regexp_matches(whole, '[#$%&*|]'), 'D', NULL),
            IF(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', NULL)
        ] IF letter IS NOT NULL] AS failed
    FROM docs
),
orders (letters) AS (
    SELECT []::VARCHAR[]
    UNION ALL SELECT letters || [letter] FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS filters (letter)
    WHERE letter NOT IN letters
),
fates AS (
    SELECT *, letters[step] IN failed AS fails, list_has_any(letters[: step - 1], failed) AS gone
    FROM judged, orders, range(1, 6) AS steps (step) WHERE len(letters) = 5
),
counted AS (
    SELECT part, array_to_string(letters, '') AS filter_order, step::INTEGER AS step, letters[step] AS filter,
        count(*) FILTER (NOT gone AND NOT fails) AS kept, count(*) FILTER (fails AND NOT gone) AS removed,
        count(*) FILTER (fails AND gone) AS redundant, count(*) FILTER (fails AND len(failed) = 1) AS unique_fails,
        count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
        count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (filter), (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley, filter FROM counted
"""

PHRASE_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
        unnest(regexp_split_to_array(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[.,;:!?\x0A-\x0D]')),
        '[^\x20\x09]+') AS words
    FROM documents
),
counts AS (
    SELECT lang, run, count(*) AS f
    FROM (
        SELECT lang, unnest([words[start : start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS run
        FROM pieces, range(1, 6) AS sizes (size)
    ) GROUP BY ALL
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
candidates AS (
    SELECT lang, run, array_to_string(run, ' ') AS phrase, f AS a FROM counts WHERE len(run) > 1 AND f >= 100
),
free AS (
    FROM candidates AS own WHERE NOT EXISTS (
        FROM candidates AS longer
        WHERE longer.lang = own.lang AND len(longer.run) > len(own.run) AND longer.a >= own.a
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
),
weakest AS (
    SELECT cuts.lang, phrase, a, head.f AS l, tail.f AS r, n,
        (1000 * a::HUGEINT * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(run))) AS k FROM free) AS cuts
    JOIN totals USING (lang)
    JOIN counts AS head ON head.lang = cuts.lang AND head.run = cuts.run[:k]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.run = cuts.run[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
"""
