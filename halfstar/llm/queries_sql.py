"""DuckDB reference SQL for the corpus query outputs that don't depend on a trained model or vocabulary."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERMS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WORD = r"[^\x20\x09-\x0D]"

CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_TERMS} AS words FROM documents),
items AS (SELECT item_id, words, least(len(words), 13) AS size
          FROM (SELECT item_id, {_TERMS} AS words FROM benchmark) WHERE len(words) > 0),
windows AS (SELECT item_id, size,
                   unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
                       AS phrase
            FROM items),
spans AS (SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
                 unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
                     AS phrase
          FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM docs)),
hit_words AS (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
              FROM spans JOIN windows USING (phrase)),
hits AS (SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
                string_agg(DISTINCT item, ',' ORDER BY item) AS listed
         FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

BASE_LICENSE_PLACES = f"""
WITH docs AS (SELECT doc_id, {_TERMS} AS words FROM documents),
phrases(phrase, label) AS (VALUES ('under the mit license', 'mit'), ('apache license version 2', 'apache-2'),
                                  ('cc by nc', 'cc-by-nc')),
spans AS (SELECT doc_id, unnest(range(len(words) - size + 1)) AS start,
                 unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
                     AS phrase
          FROM (SELECT *, unnest([3, 4]) AS size FROM docs)),
places AS (SELECT doc_id, count(*) AS n_base, min(start) AS first_word, max(start) AS last_word,
                  string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
           FROM spans JOIN phrases USING (phrase) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id)"""

BASE_QUALITY_COUNTS = f"""
WITH docs AS (SELECT doc_id, text, regexp_extract_all(text, '{_WORD}+') AS words,
                     [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '{_WORD}')] AS lines
              FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)),
windows AS (SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
                   unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS phrase
            FROM docs),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (SELECT doc_id, count(DISTINCT word) AS n
            FROM (SELECT doc_id, unnest(range(start, start + 8)) AS word FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       len(words) < 20 OR 100 * coalesce(n, 0) > 30 * len(words) AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)"""

SOURCE_DIVERGENCE = rf"""
WITH docs AS (SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                     regexp_extract_all({_LOWER}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
uses AS (SELECT doc_id, lang, source, unnest(terms) AS term FROM docs),
vocabulary AS (SELECT lang, term, 1 + 1000000000 * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
               FROM uses GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 3),
sources AS (SELECT DISTINCT lang, source FROM docs),
shares AS (SELECT lang, source, term, q, count(doc_id) AS n,
                  1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
           FROM sources JOIN vocabulary USING (lang) LEFT JOIN uses USING (lang, source, term)
           GROUP BY lang, source, term, q),
sums AS (SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
         FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
parts AS (SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
          FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
               LEFT JOIN sums USING (lang, source, item)
          WHERE source != item
          UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200"""
