"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i : i + width - 1], ' '))) AS phrase
    FROM worded WHERE kind = 'item' AND len(words) > 0
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded WHERE kind = 'document'
), ahead AS (
    SELECT row_no, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed
), hits AS (
    SELECT row_no, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
    FROM (SELECT row_no, place, width, array_to_string(words[1 : width], ' ') AS phrase
          FROM ahead, (SELECT DISTINCT width FROM windows))
    JOIN windows USING (width, phrase)
), totals AS (
    SELECT row_no, count(DISTINCT hit) AS hit_words, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(item_list, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN totals USING (row_no) WHERE kind = 'document'
"""

NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row_no, list_distinct(list_transform(
        range(1, greatest(len(words) - 4, least(len(words), 1)) + 1),
        lambda i: array_to_string(words[i : i + 4], ' '))) AS shingles
    FROM worded
), uses AS (
    SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.row_no AS src, b.row_no AS dst FROM uses a JOIN uses b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(row_no, doc_id) AS (
    SELECT row_no, doc_id FROM sets UNION SELECT dst, doc_id FROM reached JOIN links ON src = row_no
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN (SELECT row_no, min(doc_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, row_number() OVER () AS row_no, label, embedding::DOUBLE[] AS v FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v) AND len(list_filter(v, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT a.row_no AS src, b.row_no AS dst FROM usable a JOIN usable b USING (label)
    WHERE a.row_no != b.row_no AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
), reached(row_no, vec_id) AS (
    SELECT row_no, vec_id FROM vectors UNION SELECT dst, vec_id FROM reached JOIN links ON src = row_no
)
SELECT vec_id, (SELECT count(*) FROM links WHERE src = row_no) AS n_links, component_id,
       vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors JOIN (SELECT row_no, min(vec_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
"""

BENCHMARK_SEARCH = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM texts
), corpus AS (
    SELECT count(*) AS documents, sum(len(terms))::BIGINT AS length
    FROM worded WHERE kind = 'document' AND len(terms) > 0
), postings AS (
    SELECT row_no, doc_id, n, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT row_no, id AS doc_id, len(terms) AS n, unnest(terms) AS term FROM worded WHERE kind = 'document')
    GROUP BY row_no, doc_id, n, term
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * documents) // length))))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, unnest(terms) AS term FROM worded WHERE kind = 'item')
    JOIN postings USING (term), corpus GROUP BY item_id, row_no, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

DEDUPLICATED_LINES = r"""
WITH split AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row_no, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, row_no, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), judged AS (
    SELECT *, len(key) >= 40 AND count(DISTINCT row_no) OVER same >= 5
              AND doc_id IS DISTINCT FROM max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""
