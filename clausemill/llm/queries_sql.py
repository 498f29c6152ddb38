"""DuckDB reference implementations of the queries that can be expressed in SQL."""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

_FINITE_VECTORS_SQL = """
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
"""

TOP_INNER_PRODUCTS_SQL = f"""
WITH quantized AS (
    SELECT vec_id, list_transform(vector, lambda x: floor(1024 * x)) AS weights FROM ({_FINITE_VECTORS_SQL})
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.weights, v.weights)::BIGINT AS score
    FROM quantized q JOIN quantized v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""

EMBEDDING_COMPONENTS_SQL = f"""
WITH RECURSIVE usable AS (
    FROM ({_FINITE_VECTORS_SQL}) WHERE list_dot_product(vector, vector) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION
    SELECT r.vec_id, l.other_id FROM reached r JOIN links l ON l.vec_id = r.other_id
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other_id) AS component_id, vec_id = min(other_id) AS kept
FROM reached r GROUP BY vec_id
"""

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id, unnest(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path'])) FROM pages
), urls AS (
    SELECT page_id, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, path FROM parts
)
SELECT page_id, u.host, u.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       arg_max(verdict, length(r.host || r.path)) AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
GROUP BY ALL
"""
