-- Per document, the words that lie in a window of a benchmark item, and those items.
WITH texts AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
  SELECT DISTINCT id AS item_id, width, array_to_string(words[place:place + width - 1], ' ') AS said
  FROM (SELECT id, words, least(len(words), 13) AS width,
          unnest(range(1, greatest(len(words) - 11, 2))) AS place
        FROM texts WHERE is_item AND len(words) > 0)
), places AS (
  SELECT id AS doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
    unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS said
  FROM (SELECT id, words, unnest((SELECT list(DISTINCT width) FROM windows)) AS width
        FROM texts WHERE NOT is_item)
), hits AS (
  SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
  FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
        FROM places JOIN windows USING (width, said))
  GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
  coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
  coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
