"""DuckDB reference SQL for the training data queries."""

from clausemill.queries.corpus_sql import (
    DOCUMENTS,
    QA_EXAMPLES,
    WHITESPACE_CHARS,
    TRAINING_CONTRACTS,
    WORD_PATTERN,
)

WORD_TO_TOKEN_EXPR = r"regexp_replace(lower(word), '[^\pL\pN]', '', 'g')"


def _tokenize_sql(texts_sql: str) -> str:
    """Return SQL that tokenizes each distinct ``text`` into ``words`` with their ``ids``, ``starts`` and ``ends``."""
    return f"""
    WITH numbered AS MATERIALIZED (SELECT text, row_number() OVER () AS text_no
                                   FROM (SELECT DISTINCT text FROM ({texts_sql}))),
    runs AS (SELECT text_no, generate_subscripts(runs, 1) AS place, unnest(runs) AS run
             FROM (SELECT text_no, regexp_extract_all(text, '[{WHITESPACE_CHARS}]*{WORD_PATTERN}') AS runs FROM numbered)),
    located AS (SELECT text_no, place, regexp_extract(run, '{WORD_PATTERN}') AS word,
                       sum(length(run)) OVER (PARTITION BY text_no ORDER BY place)::INT AS stop FROM runs),
    listed AS (SELECT text_no, list(word ORDER BY place) AS words, list(coalesce(token_id, 3) ORDER BY place) AS ids,
                      list((stop - length(word))::INT ORDER BY place) AS starts, list(stop ORDER BY place) AS ends
               FROM located LEFT JOIN token_vocab ON token = {WORD_TO_TOKEN_EXPR} GROUP BY text_no)
    SELECT text, coalesce(words, []) AS words, coalesce(ids, []) AS ids, starts, ends
    FROM numbered LEFT JOIN listed USING (text_no)"""


def _attention_mask_sql(n_tokens: str) -> str:
    return f"list_transform(range(512), lambda i: (i < {n_tokens})::INT)"


ENCODED_LABELS = f"""
SELECT filename, contract_type, dense_rank() OVER (ORDER BY contract_type)::INT - 1 AS label,
       count(*) OVER () / (count(DISTINCT contract_type) OVER () * count(*) OVER (PARTITION BY contract_type)) AS weight
FROM ({TRAINING_CONTRACTS})"""

_SHUFFLED_CONTRACTS = f"""
SELECT filename, contract_type, count(*) OVER (PARTITION BY contract_type) AS size, count(*) OVER () AS total,
       rank() OVER (ORDER BY contract_type) - 1 AS earlier,
       row_number() OVER (PARTITION BY contract_type ORDER BY md5('42:' || filename)) AS place
FROM ({TRAINING_CONTRACTS})"""

STRATIFIED_SPLIT = f"""
WITH shuffled AS ({_SHUFFLED_CONTRACTS}),
shares AS (SELECT DISTINCT contract_type, (total + 4) // 5 AS places, size * places // total AS whole,
                  size * places % total AS remainder FROM shuffled),
quotas AS (SELECT contract_type, whole + (row_number() OVER (ORDER BY remainder DESC, contract_type)
                                          <= places - sum(whole) OVER ())::INT AS quota FROM shares)
SELECT filename, contract_type, CASE WHEN place <= quota THEN 'validation' ELSE 'train' END AS split
FROM shuffled JOIN quotas USING (contract_type)"""

STRATIFIED_FOLDS = f"""
SELECT filename, contract_type, ((earlier + ntile(5) OVER (PARTITION BY contract_type ORDER BY place) - 1) % 5)::INT
       AS fold
FROM ({_SHUFFLED_CONTRACTS})"""

RANDOM_SPLIT = f"""
SELECT article_id, para_pos, qa_pos, clause,
       CASE ntile(5) OVER (ORDER BY md5(concat_ws(':', 42, article_id, para_pos, qa_pos)))
            WHEN 1 THEN 'validation' ELSE 'train' END AS split
FROM ({QA_EXAMPLES})"""

GROUPED_SPLIT = f"""
SELECT article_id, para_pos, qa_pos, title,
       CASE WHEN dense_rank() OVER (ORDER BY ticket) <= (count(DISTINCT ticket) OVER () + 4) // 5
            THEN 'validation' ELSE 'train' END AS split
FROM ({QA_EXAMPLES})
JOIN (SELECT article_id, title, md5(coalesce('42:false:' || title, '42:true:' || article_id)) AS ticket FROM articles)
USING (article_id)"""

TOKENIZED_CONTRACTS = f"""
WITH assembled AS ({DOCUMENTS})
SELECT corpus, filename, list_resize([0] || ids[1:510] || [2], 512, 1) AS input_ids,
       {_attention_mask_sql("len(ids) + 2")} AS attention_mask, len(ids) AS n_words,
       len(list_filter(ids, lambda i: i = 3)) AS n_unknown
FROM assembled JOIN ({_tokenize_sql("FROM assembled")}) USING (text)"""

CLASSIFIER_DATASET = f"""
SELECT filename, split, label, input_ids, attention_mask
FROM ({STRATIFIED_SPLIT}) JOIN ({ENCODED_LABELS}) USING (filename)
JOIN (FROM ({TOKENIZED_CONTRACTS}) WHERE corpus = 'train') USING (filename)"""

LABELLED_WINDOWS = f"""
WITH examples AS ({QA_EXAMPLES}),
tokens AS ({_tokenize_sql("SELECT unnest([question, context]) AS text FROM examples")}),
cut AS (
    SELECT article_id, para_pos, qa_pos, q.ids AS question_ids, q.words AS question_words,
           answer_starts[1]::HUGEINT AS s, answer_starts[1]::HUGEINT + length(answer_texts[1]) AS e,
           unnest(list_transform(range(0, greatest(len(c.ids) - 128, 1), 380 - len(q.ids)), lambda o, i: {{
               'window_no': i::INT - 1,
               'context_ids': c.ids[o + 1 : o + 508 - len(q.ids)],
               'context_words': c.words[o + 1 : o + 508 - len(q.ids)],
               'word_starts': c.starts[o + 1 : o + 508 - len(q.ids)],
               'word_ends': c.ends[o + 1 : o + 508 - len(q.ids)]}}), max_depth := 2)
    FROM examples JOIN tokens q ON q.text = question JOIN tokens c ON c.text = context
    WHERE len(c.ids) > 0 AND len(q.ids) < 380)
SELECT *, len(question_ids)::INT + 3 AS context_start, context_start + len(context_ids)::INT + 1 AS n_tokens,
       list_resize([0] || question_ids || [2, 2] || context_ids || [2], 512, 1) AS input_ids,
       [NULL] || question_words || [NULL, NULL] || context_words || [NULL] AS words,
       word_starts[1] <= s AND word_ends[-1] >= e AS holds_answer,
       CASE WHEN holds_answer THEN context_start + coalesce(list_filter(range(len(context_ids)),
            lambda i: word_starts[i + 1] <= s AND s < word_ends[i + 1])[1], 0) ELSE 0 END::INT AS start_position,
       CASE WHEN holds_answer THEN context_start + coalesce(list_filter(range(len(context_ids)),
            lambda i: word_starts[i + 1] < e AND e <= word_ends[i + 1])[1], len(context_ids) - 1)
            ELSE 0 END::INT AS end_position
FROM cut"""

QA_WINDOWS = f"""
SELECT article_id, para_pos, qa_pos, window_no, input_ids, n_tokens, word_starts, word_ends FROM ({LABELLED_WINDOWS})"""

ALIGNED_SPANS = f"""
SELECT article_id, para_pos, qa_pos, window_no, start_position, end_position FROM ({LABELLED_WINDOWS})"""

QA_DATASET = f"""
SELECT article_id, para_pos, qa_pos, window_no, split, input_ids, {_attention_mask_sql("n_tokens")} AS attention_mask,
       start_position, end_position
FROM ({LABELLED_WINDOWS}) JOIN ({RANDOM_SPLIT}) USING (article_id, para_pos, qa_pos)"""


def text_vectors_sql(texts_sql: str, last_word: int = -1) -> str:
    """Return SQL for the unit ``vector`` and ``n_known`` of each distinct non-null ``text``, up to ``last_word``."""
    return f"""
    WITH numbered AS MATERIALIZED (
        SELECT text, row_number() OVER () AS text_no FROM (SELECT DISTINCT text FROM ({texts_sql}) WHERE text IS NOT NULL)),
    known AS (
        SELECT text_no, token_id, count(*) AS times
        FROM (SELECT text_no, unnest(regexp_extract_all(text, '{WORD_PATTERN}')[1:{last_word}]) AS word FROM numbered)
        JOIN (FROM token_vocab WHERE {is_finite_vector("embedding", "384")}) ON token = {WORD_TO_TOKEN_EXPR} GROUP BY ALL),
    cells AS (
        SELECT text_no, cell, sum(times * number::DOUBLE) AS total
        FROM known JOIN (SELECT token_id, generate_subscripts(embedding, 1) AS cell, unnest(embedding) AS number
                         FROM token_vocab) USING (token_id) GROUP BY ALL),
    sums AS (SELECT text_no, list(total ORDER BY cell) AS totals, sqrt(sum(total * total)) AS size
             FROM cells GROUP BY ALL)
    SELECT text, coalesce((SELECT sum(times) FROM known WHERE known.text_no = numbered.text_no), 0)::BIGINT AS n_known,
           CASE WHEN size > 0 THEN list_transform(totals, lambda x: x / size)
                ELSE list_resize([]::DOUBLE[], 384, 0) END AS vector
    FROM numbered LEFT JOIN sums USING (text_no)"""


def is_finite_vector(vector: str, size: str) -> str:
    return f"(len({vector}) = {size} AND len(list_filter({vector}, lambda x: isfinite(x))) = {size}) IS TRUE"
