"""DuckDB reference SQL for the corpus queries, run against views named after the input tables."""

WHITESPACE_CHARS = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def title_type(title: str) -> str:
    return f"""coalesce((SELECT arg_min(known.contract_type, known.type_pos) FROM contract_types known
                         WHERE contains(lower({title}), lower(known.contract_type))), 'Unknown')"""


def _json_array_all_sql(parent: str, field: str, item: str, condition: str) -> str:
    return f"""json_type({parent}, '$.{field}') = 'ARRAY' AND len(list_filter(
        json_extract({parent}, '$.{field}[*]'), lambda {item}: ({condition}) IS NOT TRUE)) = 0"""


_ANSWER_IS_VALID = "json_type(n, '$.text') = 'VARCHAR' AND json_type(n, '$.answer_start') IN ('BIGINT', 'UBIGINT')"
_QUESTION_IS_VALID = f"""json_type(q, '$.question') = 'VARCHAR'
    AND coalesce(json_type(q, '$.is_impossible'), 'NULL') IN ('NULL', 'BOOLEAN')
    AND {_json_array_all_sql("q", "answers", "n", _ANSWER_IS_VALID)}"""
_PARAGRAPH_IS_VALID = f"json_type(p, '$.context') = 'VARCHAR' AND {_json_array_all_sql('p', 'qas', 'q', _QUESTION_IS_VALID)}"
_ARTICLE_IS_VALID = f"json_type(a, '$.title') = 'VARCHAR' AND {_json_array_all_sql('a', 'paragraphs', 'p', _PARAGRAPH_IS_VALID)}"

_VALIDATED_FILES = f"""
SELECT *, CASE WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
               WHEN {_json_array_all_sql("parsed", "data", "a", _ARTICLE_IS_VALID)} THEN 'ok'
               ELSE 'bad_layout' END AS status
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS parsed FROM corpus_files)"""

FILE_STATUSES = f"""
SELECT source_file, status, CASE WHEN status = 'ok' THEN json_array_length(parsed, '$.data')::INT END AS n_articles
FROM ({_VALIDATED_FILES})"""

DELIVERED_ARTICLES = f"""
SELECT source_file, article_pos, corpus, article.title, article.paragraphs
FROM (SELECT source_file, corpus, generate_subscripts(items, 1)::INT - 1 AS article_pos, unnest(items) AS article
      FROM (SELECT source_file, corpus, from_json(json_extract(parsed, '$.data'),
                '[{{"title": "VARCHAR", "paragraphs": [{{"context": "VARCHAR", "qas": [{{"question": "VARCHAR",
                   "is_impossible": "BOOLEAN", "answers": [{{"text": "VARCHAR", "answer_start": "BIGINT"}}]}}]}}]}}]'
            ) AS items
            FROM ({_VALIDATED_FILES}) WHERE status = 'ok'))"""

IMPORTED_ARTICLES = f"""
SELECT row_number() OVER (ORDER BY corpus, source_file, article_pos) AS article_id, corpus, title, paragraphs
FROM ({DELIVERED_ARTICLES})"""

_DELIVERED_CONTEXTS = f"""
SELECT source_file, article_pos, corpus, title AS filename,
       generate_subscripts(paragraphs, 1) AS para_pos, unnest(paragraphs).context AS context
FROM ({DELIVERED_ARTICLES})"""

LOADED_CONTRACTS = f"""
SELECT * FROM (
    SELECT *, {title_type("filename")} AS contract_type
    FROM (SELECT corpus, filename, string_agg(context, chr(10) ORDER BY source_file, article_pos, para_pos) AS text
          FROM ({_DELIVERED_CONTEXTS}) GROUP BY ALL))
WHERE contract_type != 'Unknown'
QUALIFY count(*) OVER (PARTITION BY corpus, contract_type) >= 5"""

CONTRACTS_BY_FILE = f"""
SELECT *, count(*) OVER (PARTITION BY corpus, contract_type) AS class_size,
       contract_type != 'Unknown' AND class_size >= 5 AS kept
FROM (SELECT *, {title_type("filename")} AS contract_type
      FROM (SELECT source_file AS corpus, filename, string_agg(context, chr(10) ORDER BY article_pos, para_pos) AS text
            FROM ({_DELIVERED_CONTEXTS}) GROUP BY source_file, filename))"""

LATEST_VERSIONS = f"""
SELECT corpus, filename, source_file, string_agg(context, chr(10) ORDER BY article_pos, para_pos) AS text
FROM ({_DELIVERED_CONTEXTS}) JOIN (SELECT source_file, exported_at FROM corpus_files) USING (source_file)
GROUP BY corpus, filename, source_file, exported_at
QUALIFY row_number() OVER (PARTITION BY corpus, filename ORDER BY exported_at DESC, source_file DESC) = 1"""

EXPORTED_ARTICLES = """
SELECT corpus, (place // 500)::INT AS file_no, (place % 500)::INT AS article_pos, title,
       [{'context': p.context,
         'qas': [{'question': q.question, 'is_impossible': q.is_impossible,
                  'answers': [a FOR a IN coalesce(q.answers, []) IF a.text IS NOT NULL AND a.answer_start IS NOT NULL]}
                 FOR q IN coalesce(p.qas, []) IF q.question IS NOT NULL]}
        FOR p IN coalesce(paragraphs, []) IF p.context IS NOT NULL] AS paragraphs
FROM (SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY article_id) - 1 AS place
      FROM articles WHERE title IS NOT NULL)"""

_PARAGRAPHS = """
SELECT article_id, corpus, title, generate_subscripts(paragraphs, 1)::INT - 1 AS para_pos,
       unnest(paragraphs).context AS context, unnest(paragraphs).qas AS qas
FROM articles"""

PARAGRAPHS = f"""
SELECT article_id, para_pos, title, context, length(context)::INT AS n_chars,
       coalesce(length(context) <= 8000, false) AS short_enough
FROM ({_PARAGRAPHS})"""

_QUESTIONS = f"""
SELECT article_id, para_pos, qa_pos, context, qa.question, qa.is_impossible, qa.answers,
       coalesce(qa.answers[1].text, 'NOT FOUND') AS gold
FROM (SELECT article_id, para_pos, context, generate_subscripts(qas, 1)::INT - 1 AS qa_pos, unnest(qas) AS qa
      FROM ({_PARAGRAPHS}))"""

QUESTIONS = f"SELECT * EXCLUDE (context) FROM ({_QUESTIONS})"

DOCUMENTS = f"""
SELECT corpus, title AS filename, string_agg(context, chr(10) ORDER BY article_id, para_pos) AS text,
       count(*) AS n_paragraphs
FROM ({_PARAGRAPHS}) WHERE title IS NOT NULL AND context IS NOT NULL GROUP BY ALL"""

MERGED_CONTRACTS = f"""
SELECT corpus, filename, coalesce(delivered.text, stored.text) AS text, source_file,
       CASE WHEN source_file IS NULL THEN 'kept' WHEN stored.text IS NULL THEN 'inserted'
            WHEN stored.text = delivered.text THEN 'unchanged' ELSE 'updated' END AS action
FROM ({DOCUMENTS}) stored FULL JOIN ({LATEST_VERSIONS}) delivered USING (corpus, filename)"""

TITLE_LABELS = rf"""
SELECT filename, {title_type("filename")} AS contract_type,
       coalesce((SELECT arg_min(known.contract_type, known.type_pos) FROM contract_types known
                 WHERE CASE WHEN contains(lower(filename), lower(known.contract_type)) THEN regexp_matches(
                     lower(filename),
                     '(^|[^\pL\pN])' || regexp_escape(lower(known.contract_type)) || '($|[^\pL\pN])') END),
                'Unknown') AS whole_word_type
FROM (SELECT DISTINCT title AS filename FROM articles WHERE title IS NOT NULL)"""

TYPED_DOCUMENTS = f"SELECT corpus, filename, text, {title_type('filename')} AS contract_type FROM ({DOCUMENTS})"

LABELLED_CONTRACTS = f"""
SELECT * FROM ({TYPED_DOCUMENTS}) WHERE contract_type != 'Unknown'
QUALIFY count(*) OVER (PARTITION BY corpus, contract_type) >= 5"""

TRAINING_CONTRACTS = f"SELECT * FROM ({LABELLED_CONTRACTS}) WHERE corpus = 'train'"

CLASS_COUNTS = f"""
SELECT corpus, contract_type, count(*) AS contracts, count(*) / sum(count(*)) OVER (PARTITION BY corpus) AS share,
       contract_type != 'Unknown' AND count(*) >= 5 AS kept
FROM ({TYPED_DOCUMENTS}) GROUP BY corpus, contract_type"""

_TAGGED_QUESTIONS = f"""
SELECT *, coalesce(CASE WHEN is_impossible IS NOT TRUE THEN
              list_filter(answers, lambda a: a.text IS NOT NULL AND a.answer_start IS NOT NULL) END, []) AS usable
FROM (SELECT *, (SELECT arg_min(clause, clause_pos) FROM clause_types
                 WHERE contains(lower(question), lower(clause))) AS clause
      FROM ({_QUESTIONS}))"""

QUESTION_TAGS = f"""
SELECT question, count(*) AS asked, count(*) FILTER (len(usable) > 0) AS answered, clause
FROM ({_TAGGED_QUESTIONS}) WHERE question IS NOT NULL GROUP BY ALL"""

_TRACKED_QUESTIONS = f"SELECT * FROM ({_TAGGED_QUESTIONS}) WHERE clause IS NOT NULL AND context IS NOT NULL"

QA_EXAMPLES = f"""
SELECT article_id, para_pos, qa_pos, clause, question, context,
       list_transform(usable, lambda a: a.text) AS answer_texts,
       list_transform(usable, lambda a: a.answer_start) AS answer_starts
FROM ({_TRACKED_QUESTIONS})"""

EVALUATION_PAIRS = f"""
SELECT article_id, para_pos, qa_pos, question, context, clause, gold
FROM ({_TRACKED_QUESTIONS}) WHERE length(context) <= 8000"""


def chunks_sql(texts_sql: str) -> str:
    """Return SQL that explodes the ``text`` column into one row per chunk."""
    return f"""
    SELECT * EXCLUDE (taken), len(taken)::INT AS n_words, array_to_string(taken, ' ') AS text
    FROM (SELECT * EXCLUDE (words),
                 unnest(list_transform(range(0, len(words), 450),
                        lambda o: {{'word_offset': o::INT, 'taken': words[o + 1 : o + 500]}}), max_depth := 2)
          FROM (SELECT * EXCLUDE (text), regexp_extract_all(text, '{WORD_PATTERN}') AS words FROM ({texts_sql})))
    WHERE length(array_to_string(taken, ' ')) >= 50"""


DATASET_COUNTS = f"""
WITH assembled AS ({DOCUMENTS}), labelled AS ({LABELLED_CONTRACTS}), chunks AS ({chunks_sql("FROM labelled")}),
     examples AS (SELECT corpus, length(context) AS n_chars FROM ({QA_EXAMPLES}) JOIN articles USING (article_id))
SELECT corpus, n_articles,
       (SELECT count(*) FROM assembled d WHERE d.corpus = c.corpus) AS n_contracts,
       (SELECT count(DISTINCT filename) FROM assembled d JOIN assembled e USING (filename)
        WHERE d.corpus = c.corpus AND e.corpus != c.corpus) AS n_shared,
       (SELECT count(*) FROM labelled l WHERE l.corpus = c.corpus) AS n_labelled,
       (SELECT count(DISTINCT contract_type) FROM labelled l WHERE l.corpus = c.corpus) AS n_classes,
       (SELECT count(*) FROM chunks k WHERE k.corpus = c.corpus) AS n_chunks,
       (SELECT count(*) FROM examples e WHERE e.corpus = c.corpus) AS n_examples,
       (SELECT count(*) FROM examples e WHERE e.corpus = c.corpus AND n_chars <= 8000) AS n_pairs
FROM (SELECT corpus, count(*) AS n_articles FROM articles GROUP BY corpus) c"""

FIRST_ARTICLES = f"""
SELECT article_id, row_number() OVER (ORDER BY article_id)::INT - 1 AS sample_pos, title,
       (SELECT count(*) FROM ({EVALUATION_PAIRS}) p WHERE p.article_id = a.article_id) AS pairs
FROM (SELECT article_id, title FROM articles WHERE corpus = 'train' ORDER BY article_id LIMIT 20) a"""

ANSWER_AUDIT = f"""
WITH marked AS (
    SELECT article_id, para_pos, qa_pos, generate_subscripts(answers, 1)::INT - 1 AS answer_pos, context,
           is_impossible, unnest(answers).text AS text, unnest(answers).answer_start AS answer_start
    FROM ({_QUESTIONS})),
halves AS (
    SELECT *, least(greatest(answer_start, 0), length(context)) AS origin,
           context[: origin + length(text)] AS head, context[origin + 1 :] AS tail
    FROM marked),
candidates AS (
    SELECT *, [CASE WHEN contains(head,
                                  text) THEN length(regexp_extract(head, '(?s)^(.*)' || regexp_escape(text), 1)) END,
               CASE WHEN contains(tail, text) THEN origin + instr(tail, text) - 1 END] AS found
    FROM halves),
located AS (
    SELECT *, CASE WHEN answer_start IS NOT NULL AND text != ''
                   THEN list_min([(abs(i::HUGEINT - answer_start), i) FOR i IN found IF i IS NOT NULL])[2]
                   END AS true_start
    FROM candidates)
SELECT article_id, para_pos, qa_pos, answer_pos,
       CASE WHEN context IS NULL OR answer_start IS NULL OR coalesce(text, '') = '' THEN 'incomplete'
            WHEN true_start = answer_start THEN 'ok'
            WHEN true_start IS NOT NULL THEN 'shifted' ELSE 'absent' END AS status,
       true_start, is_impossible IS TRUE AS contradicted
FROM located"""

_EXAMPLES_WITH_ARTICLE = f"""
SELECT e.* EXCLUDE (context), corpus, title AS filename, filer_id, received_at
FROM ({QA_EXAMPLES}) e JOIN articles USING (article_id)"""

CLAUSE_REGISTER = f"""
SELECT corpus, filename, clause, contract_type,
       CASE WHEN n IS NULL THEN 'not_asked' WHEN n > 0 THEN 'present' ELSE 'absent' END AS status,
       wording, coalesce(n, 0)::BIGINT AS n_wordings
FROM (SELECT corpus, filename, contract_type, unnest((SELECT list(clause) FROM clause_types)) AS clause
      FROM ({LABELLED_CONTRACTS}))
LEFT JOIN (SELECT corpus, filename, clause, list_unique(flatten(list(answer_texts))) AS n,
                  flatten(list(answer_texts ORDER BY article_id, para_pos, qa_pos))[1] AS wording
           FROM ({_EXAMPLES_WITH_ARTICLE}) GROUP BY ALL) USING (corpus, filename, clause)"""

CLAUSE_COVERAGE = f"""
WITH rates AS (
    SELECT corpus, coalesce(contract_type, 'ALL') AS contract_type, clause, count(*) AS contracts,
           count(*) FILTER (status != 'not_asked') AS asked, count(*) FILTER (status = 'present') AS present,
           present / nullif(asked, 0) AS rate
    FROM ({CLAUSE_REGISTER}) GROUP BY corpus, clause, ROLLUP (contract_type))
SELECT rates.*, rates.rate / nullif(overall.rate, 0) AS lift
FROM rates JOIN (FROM rates WHERE contract_type = 'ALL') overall USING (corpus, clause)"""

FILER_PROFILES = f"""
SELECT filer_id, clause, count(DISTINCT article_id) AS articles_asked,
       count(DISTINCT article_id) FILTER (len(answer_texts) > 0) AS articles_with,
       list_unique(flatten(list(answer_texts)))::BIGINT AS n_wordings,
       flatten(list(answer_texts ORDER BY received_at DESC, article_id DESC, para_pos, qa_pos))[1] AS latest_wording
FROM ({_EXAMPLES_WITH_ARTICLE}) WHERE filer_id IS NOT NULL GROUP BY ALL"""
