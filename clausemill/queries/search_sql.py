"""Brute-force DuckDB reference SQL for the exact search queries."""

from clausemill.functions.prompts import ANSWER_INSTRUCTIONS
from clausemill.queries.classify_sql import term_counts_sql, term_weights_sql
from clausemill.queries.corpus_sql import (
    CLAUSE_REGISTER,
    DOCUMENTS,
    PARAGRAPHS,
    QA_EXAMPLES,
    TRAINING_CONTRACTS,
    WORD_PATTERN,
    chunks_sql,
)
from clausemill.queries.datasets_sql import is_finite_vector, text_vectors_sql
from clausemill.queries.search import SAMPLE_QUESTION


def _is_valid_embedding(vector: str) -> str:
    return f"({is_finite_vector(vector, '384')} AND len(list_filter({vector}, lambda x: x != 0)) > 0)"


WORD_CHUNKS = f"""
SELECT corpus, filename || '_chunk_' || word_offset AS chunk_id, filename, word_offset, n_words, text
FROM ({chunks_sql(DOCUMENTS)})"""

PARAGRAPH_EMBEDDINGS = f"""
WITH contexts AS (SELECT article_id, para_pos, context AS text FROM ({PARAGRAPHS}))
SELECT article_id, para_pos, n_known, vector::FLOAT[] AS embedding FROM contexts JOIN ({text_vectors_sql("FROM contexts")})
USING (text)"""


def collection_sql(contracts: str) -> str:
    return f"""
    WITH chunks AS ({chunks_sql(contracts)})
    SELECT filename || '_chunk_' || word_offset AS chunk_id, text, filename, contract_type, vector::FLOAT[] AS embedding
    FROM chunks JOIN ({text_vectors_sql("FROM chunks")}) USING (text)"""


NEW_COLLECTION = collection_sql(TRAINING_CONTRACTS)

_CURRENT_CHUNKS = f"""
SELECT filename || '_chunk_' || word_offset AS chunk_id, text, filename, contract_type
FROM ({chunks_sql(TRAINING_CONTRACTS)})"""

APPENDED_COLLECTION = f"""
SELECT chunk_id, text, filename, contract_type, len(embedding)::INT AS dims, false AS added FROM stored_chunks
UNION ALL
SELECT *, 384, true FROM ({_CURRENT_CHUNKS}) ANTI JOIN stored_chunks USING (chunk_id)"""

COLLECTION_CHANGES = f"""
SELECT chunk_id,
       CASE WHEN s.chunk_id IS NULL THEN 'inserted'
            WHEN c.chunk_id IS NULL THEN
                CASE WHEN s.filename IN (SELECT filename FROM ({TRAINING_CONTRACTS})) THEN 'deleted' ELSE 'kept' END
            WHEN s.text = c.text AND s.filename = c.filename AND s.contract_type = c.contract_type
                 AND {is_finite_vector("embedding", "384")} THEN 'kept'
            ELSE 'updated' END AS action,
       coalesce(c.text, s.text) AS text, coalesce(c.filename, s.filename) AS filename,
       coalesce(c.contract_type, s.contract_type) AS contract_type
FROM stored_chunks s FULL JOIN ({_CURRENT_CHUNKS}) c USING (chunk_id)"""

COLLECTION_SUMMARY = f"""
SELECT coalesce(contract_type, 'Unknown') AS contract_type, count(*) AS chunks, count(DISTINCT filename) AS contracts,
       count(size) AS searchable, count(*) FILTER (text IS NULL OR filename IS NULL) AS incomplete,
       min(size) AS min_norm, max(size) AS max_norm
FROM (SELECT *, CASE WHEN {_is_valid_embedding("embedding")}
                     THEN sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x))) END AS size
                     FROM stored_chunks)
GROUP BY ALL"""


def _distances_sql(questions: str, chunks: str) -> str:
    return f"""
    SELECT query_id, wanted_type, chunk_id, filename, contract_type, c.text,
           pow(list_distance(vector, embedding::DOUBLE[]), 2) AS distance
    FROM (SELECT query_id, contract_type AS wanted_type, vector
          FROM ({questions}) JOIN ({text_vectors_sql(f"SELECT question AS text FROM ({questions})")}) ON text = question
          WHERE {_is_valid_embedding("vector")}) q,
         (SELECT * FROM ({chunks}) WHERE {_is_valid_embedding("embedding")}) c"""


def _top_k_sql(distances: str, columns: str, k: int = 5) -> str:
    return f"""
    SELECT {columns} FROM (
        SELECT *, text[:200] AS preview,
               row_number() OVER (PARTITION BY query_id ORDER BY round(distance, 9), chunk_id)::INT AS rank
        FROM ({distances}))
    WHERE rank <= {k}"""


_STORED_DISTANCES = _distances_sql("FROM search_questions", "FROM stored_chunks")
_GOVERNING_LAW = "SELECT 0 AS query_id, 'What is the governing law?' AS question, NULL AS contract_type"

NEAREST_CHUNKS = _top_k_sql(
    _STORED_DISTANCES,
    "query_id, rank, chunk_id, filename, contract_type, text, distance",
)

GOVERNING_LAW_CHUNKS = _top_k_sql(
    _distances_sql(_GOVERNING_LAW, "FROM stored_chunks"),
    "rank, chunk_id, filename, preview, distance",
    k=3,
)

NEAREST_CHUNKS_OF_TYPE = _top_k_sql(
    f"FROM ({_STORED_DISTANCES}) WHERE wanted_type IS NULL OR wanted_type = contract_type",
    "query_id, rank, chunk_id, filename, contract_type, distance",
)

NEAREST_CONTRACTS = _top_k_sql(
    f"""FROM ({_STORED_DISTANCES}) WHERE filename IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY query_id, filename ORDER BY round(distance, 9), chunk_id) = 1""",
    "query_id, rank, filename, chunk_id, preview, distance",
)

NEAREST_NEW_CHUNKS = _top_k_sql(
    _distances_sql("FROM search_questions", NEW_COLLECTION),
    "query_id, rank, chunk_id, filename, contract_type, preview, distance",
)

KEYWORD_HITS = f"""
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, filename)::INT AS rank,
       filename, score
FROM (SELECT query_id, filename, sum(q.weight * c.weight) AS score
      FROM ({term_weights_sql("SELECT query_id, question AS text FROM search_questions", "query_id")}) q
      JOIN ({term_weights_sql(TRAINING_CONTRACTS, "filename")}) c USING (term) GROUP BY ALL)
QUALIFY rank <= 5"""

_NEAREST_NEW_CONTRACTS = _top_k_sql(
    f"""FROM ({_distances_sql("FROM search_questions", NEW_COLLECTION)})
        QUALIFY row_number() OVER (PARTITION BY query_id, filename ORDER BY round(distance, 9), chunk_id) = 1""",
    "query_id, rank, filename",
)

SEARCH_COMPARISON = f"""
WITH register AS (SELECT filename, clause, status = 'present' AS relevant
                  FROM ({CLAUSE_REGISTER}) WHERE corpus = 'train'),
asked AS (SELECT query_id, arg_min(clause, clause_pos) AS clause
          FROM search_questions JOIN clause_types ON contains(lower(question), lower(clause)) GROUP BY ALL),
hits AS (SELECT 'keyword' AS method, query_id, rank, filename FROM ({KEYWORD_HITS})
         UNION ALL SELECT 'vector', * FROM ({_NEAREST_NEW_CONTRACTS})),
found AS (SELECT method, query_id, count(*) AS n, min(rank) AS best
          FROM hits JOIN asked USING (query_id) JOIN register USING (filename, clause) WHERE relevant GROUP BY ALL),
judged AS (FROM (VALUES ('keyword'), ('vector')) methods(method) LEFT JOIN asked ON true
           LEFT JOIN found USING (method, query_id)
           LEFT JOIN (SELECT clause, avg(relevant::INT) AS share FROM register GROUP BY ALL) USING (clause))
SELECT method, coalesce(clause, 'ALL') AS clause, count(query_id) AS questions,
       coalesce(sum(n), 0) / 5 / nullif(questions, 0) AS precision_at_5,
       coalesce(sum(1 / best), 0) / nullif(questions, 0) AS mrr,
       coalesce(sum(share), 0) / nullif(questions, 0) AS chance
FROM judged GROUP BY method, ROLLUP (judged.clause) HAVING questions > 0 OR grouping(judged.clause) = 1"""


def _grounded_questions_sql(questions: str) -> str:
    hits = _top_k_sql(
        _distances_sql(questions, "FROM stored_chunks"),
        "query_id, rank, chunk_id, filename, text, preview",
    )
    return f"""
    SELECT query_id, question, coalesce(ids, []) AS chunk_ids, coalesce(names, []) AS sources,
           coalesce(openings, []) AS previews, coalesce(excerpts, '') AS context,
           'Question: ' || question || chr(10) || chr(10) || 'Contract excerpts:' || chr(10) || context AS user_message,
           list_filter(string_split(user_message, chr(10)), lambda line: starts_with(line, '[Source: ')) AS cited,
           list_filter(cited, lambda line, i: list_position(cited, line) = i) AS cited_once,
           nullif(array_to_string(cited_once, ' '), '') AS answer
    FROM ({questions})
    LEFT JOIN (SELECT query_id, list(chunk_id ORDER BY rank) AS ids,
                      list(coalesce(filename, '') ORDER BY rank) AS names,
                      list(coalesce(preview, '') ORDER BY rank) AS openings,
                      string_agg(concat(chr(10), '[Source: ', filename, ']', chr(10), text[:1000], chr(10)),
                                 '' ORDER BY rank) AS excerpts
               FROM ({hits}) GROUP BY query_id) USING (query_id)
    WHERE question IS NOT NULL"""


GROUNDED_QUESTIONS = _grounded_questions_sql("FROM search_questions")

SAMPLE_ANSWER = f"""
SELECT question, chunk_ids, sources, previews, answer
FROM ({_grounded_questions_sql(f"SELECT 0 AS query_id, '{SAMPLE_QUESTION}' AS question, NULL AS contract_type")})"""

QUESTION_CONTEXTS = (
    f"SELECT query_id, question, chunk_ids, context FROM ({GROUNDED_QUESTIONS})"
)

ANSWER_REQUESTS = f"""
SELECT query_id, '{ANSWER_INSTRUCTIONS}' AS system_message, user_message, 0::DOUBLE AS temperature, 500 AS max_tokens
FROM ({GROUNDED_QUESTIONS})"""

CITED_ANSWERS = f"SELECT query_id, question, len(chunk_ids)::INT AS hits, context, answer FROM ({GROUNDED_QUESTIONS})"

RETRIEVAL_RECALL = f"""
WITH examples AS (
    SELECT *, array_to_string(regexp_extract_all(answer_texts[1], '{WORD_PATTERN}'), ' ') AS answer FROM ({QA_EXAMPLES})
    WHERE answer != ''),
chunks AS (
    SELECT * FROM ({chunks_sql("SELECT DISTINCT article_id, para_pos, context AS text FROM examples")})
    QUALIFY count(*) OVER (PARTITION BY article_id, para_pos) > 1),
vectors AS ({text_vectors_sql("SELECT text FROM chunks UNION SELECT question FROM examples")}),
ranked AS (
    SELECT article_id, para_pos, qa_pos, clause, contains(chunks.text, answer) AS relevant,
           row_number() OVER (PARTITION BY article_id, para_pos, qa_pos
                              ORDER BY round(list_dot_product(q.vector, c.vector), 9) DESC, word_offset) AS place
    FROM examples JOIN chunks USING (article_id, para_pos)
    JOIN vectors q ON q.text = question JOIN vectors c ON c.text = chunks.text)
SELECT clause, count(*) AS examples, count(*) FILTER (found = 1) / count(*) AS recall_at_1,
       count(*) FILTER (found <= 5) / count(*) AS recall_at_5, avg(coalesce(1 / found, 0)) AS mrr
FROM (SELECT clause, min(place) FILTER (relevant) AS found FROM ranked GROUP BY article_id, para_pos, qa_pos, clause)
GROUP BY clause"""


def _hashed_features_sql(texts: str, key: str) -> str:
    return f"""
    SELECT {key}, cell, total / sqrt(sum(total * total) OVER (PARTITION BY {key})) AS number
    FROM (SELECT {key}, x // 2 % 384 AS cell, sum(x % 2 * 2 - 1) AS total
          FROM (SELECT {key}, ('0x' || md5(term)[:8])::BIGINT AS x FROM ({term_counts_sql(texts, key)})) GROUP BY ALL)
    WHERE total != 0"""


REEMBEDDED_COLLECTION = f"""
SELECT chunk_id, text, filename, contract_type,
       CASE WHEN text IS NOT NULL THEN list_transform(range(384), lambda cell: coalesce(cells[cell], 0))::FLOAT[] END
           AS embedding,
       coalesce({_is_valid_embedding("stored_chunks.embedding")}, false) AS was_searchable, cells IS NOT NULL AS searchable
FROM stored_chunks
LEFT JOIN (SELECT chunk_id, map(list(cell), list(number)) AS cells
           FROM ({_hashed_features_sql("FROM stored_chunks", "chunk_id")}) GROUP BY chunk_id) USING (chunk_id)"""

HASHED_SEARCH_HITS = f"""
WITH asked AS ({_hashed_features_sql("FROM benchmark", "item_id")}),
passages AS ({_hashed_features_sql(chunks_sql("SELECT doc_id, text FROM documents"), "doc_id, word_offset")}),
products AS (SELECT item_id, doc_id, word_offset, sum(asked.number * passages.number) AS product
             FROM asked JOIN passages USING (cell) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY distance, chunk_id)::INT AS rank, chunk_id, doc_id,
       distance
FROM (SELECT *, doc_id || '_chunk_' || word_offset AS chunk_id, abs(round(2 - 2 * coalesce(product, 0), 9)) AS distance
      FROM (FROM (SELECT DISTINCT item_id FROM asked), (SELECT DISTINCT doc_id, word_offset FROM passages))
      LEFT JOIN products USING (item_id, doc_id, word_offset))
QUALIFY rank <= 5"""
