"""Brute-force DuckDB SQL reference implementations of selected corpus queries."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Computes connected components as `groups (id, component_id, n_links)` from `nodes (id)` and the
# symmetric edge list `links (a, b)`.
_GROUPS = """
reached AS (
    SELECT id, id AS origin FROM nodes
    UNION SELECT b, origin FROM reached JOIN links ON a = id WHERE origin < b),
groups AS (
    SELECT id, min(origin) AS component_id, (SELECT count(*) FROM links WHERE a = id) AS n_links
    FROM reached GROUP BY id)"""

EMBEDDING_GROUPS = f"""WITH RECURSIVE
nodes AS (SELECT vec_id AS id, label, embedding::double[] AS v FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0),
links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b
    FROM usable x JOIN usable y ON x.label = y.label AND len(x.v) = len(y.v)
    WHERE x.id <> y.id AND list_cosine_similarity(x.v, y.v) >= 0.93),
{_GROUPS}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM groups"""

DOCUMENT_GROUPS = rf"""WITH RECURSIVE
worded AS (
    SELECT doc_id AS id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS w FROM documents),
placed AS (SELECT id, len(w) AS n, generate_subscripts(w, 1) AS i, unnest(w) AS word FROM worded),
shingles AS MATERIALIZED (
    SELECT DISTINCT id, string_agg(word, ' ') OVER (
        PARTITION BY id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY i <= greatest(n - 4, 1)),
nodes AS (SELECT id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (id) GROUP BY id),
common AS (
    SELECT x.id AS a, y.id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) WHERE x.id <> y.id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM common JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
    WHERE 100 * shared >= 80 * (x.size + y.size - shared)),
{_GROUPS}
SELECT id AS doc_id, size AS n_shingles, component_id, n_links FROM groups JOIN nodes USING (id)"""

_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

DOCUMENT_CONTAMINATION = f"""WITH
worded AS MATERIALIZED (SELECT doc_id, {_WORDS} AS w FROM documents),
placed AS (SELECT doc_id, generate_subscripts(w, 1) AS i, unnest(w) AS word FROM worded),
ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed),
phrases AS (
    SELECT item_id::varchar AS item,
        unnest([w[i:i + 9] FOR i IN range(1, greatest(len(w) - 9, 1) + 1)]) AS phrase
    FROM (SELECT item_id, {_WORDS} AS w FROM benchmark)),
hits AS (
    SELECT doc_id, item, unnest(range(i, i + len(phrase))) AS place
    FROM ahead JOIN phrases ON word = phrase[1] AND words[:len(phrase)] = phrase)
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""
