"""DuckDB reference SQL for the output of the streaming jobs after all input has been processed."""

from clausemill.queries.classify_sql import predictions_sql
from clausemill.queries.corpus_sql import (
    DELIVERED_ARTICLES,
    EVALUATION_PAIRS,
    LATEST_VERSIONS,
    PARAGRAPHS,
    title_type,
)
from clausemill.queries.extract_sql import is_correct
from clausemill.queries.search_sql import GROUNDED_QUESTIONS, collection_sql

INGESTED_ARTICLES = f"""
SELECT source_file, article_pos, corpus, title, {title_type("title")} AS contract_type,
       len(paragraphs)::INT AS n_paragraphs,
       len(flatten(list_transform(paragraphs, lambda p: p.qas)))::INT AS n_questions
FROM ({DELIVERED_ARTICLES})"""

DELIVERED_COLLECTION = f"""
WITH winners AS (
    SELECT * FROM (SELECT *, {title_type("filename")} AS contract_type FROM ({LATEST_VERSIONS}) WHERE corpus = 'train')
    WHERE contract_type != 'Unknown')
SELECT stored.*, source_file FROM ({collection_sql("FROM winners")}) stored JOIN winners USING (filename)"""

_ARTICLE_TEXTS = f"""
SELECT article_id, title, string_agg(context, chr(10) ORDER BY para_pos) AS text
FROM ({PARAGRAPHS}) WHERE context IS NOT NULL GROUP BY ALL"""

RUNNING_CLASS_COUNTS = f"""
SELECT corpus, contract_type, count(*) AS n_articles, count(DISTINCT title) AS contracts,
       contract_type != 'Unknown' AND contracts >= 5 AS kept
FROM (SELECT corpus, title, {title_type("title")} AS contract_type
      FROM articles SEMI JOIN (SELECT article_id FROM ({_ARTICLE_TEXTS})) USING (article_id) WHERE title IS NOT NULL)
GROUP BY corpus, contract_type"""

CLASSIFIED_ARTICLES = f"""
WITH arrived AS (SELECT *, {title_type("title")} AS title_type FROM ({_ARTICLE_TEXTS}))
SELECT article_id, title_type, predicted, probability,
       title_type != 'Unknown' AND title_type IS DISTINCT FROM predicted AS disagrees
FROM arrived JOIN ({predictions_sql("FROM arrived")}) USING (text)"""

LATEST_REPLIES = """
SELECT model, article_id, para_pos, clause, count(*) AS calls, count(*) FILTER (status != 'ok') AS failed,
       first(reply_id ORDER BY requested_at DESC, reply_id DESC) FILTER (status = 'ok') AS reply_id,
       first(coalesce(reply, '') ORDER BY requested_at DESC, reply_id DESC) FILTER (status = 'ok') AS reply
FROM (SELECT DISTINCT * FROM llm_replies) GROUP BY ALL"""

DAILY_ACCURACY = f"""
SELECT model, requested_at::DATE AS day, count(*) AS calls, count(*) FILTER (status != 'ok') AS failed,
       count(gold) FILTER (status = 'ok') AS scored,
       count(gold) FILTER (status = 'ok' AND {is_correct("coalesce(reply, '')")}) AS correct,
       correct / nullif(scored, 0) AS accuracy
FROM (SELECT DISTINCT * FROM llm_replies)
LEFT JOIN (SELECT article_id, para_pos, clause, arg_min(gold, qa_pos) AS gold FROM ({EVALUATION_PAIRS}) GROUP BY ALL)
USING (article_id, para_pos, clause)
GROUP BY model, day"""

STREAMED_ANSWERS = f"SELECT query_id, chunk_ids, answer FROM ({GROUNDED_QUESTIONS})"
