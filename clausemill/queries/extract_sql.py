"""DuckDB reference SQL for the extraction queries."""

from clausemill.functions.prompts import EXTRACTION_INSTRUCTIONS
from clausemill.queries.classify_sql import CLASSIFIED_CONTRACTS
from clausemill.queries.corpus_sql import (
    EVALUATION_PAIRS,
    PARAGRAPHS,
    QA_EXAMPLES,
    WHITESPACE_CHARS,
    TYPED_DOCUMENTS,
    WORD_PATTERN,
)
from clausemill.queries.datasets_sql import (
    LABELLED_WINDOWS,
    WORD_TO_TOKEN_EXPR,
    is_finite_vector,
)


def _strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def is_correct(predicted: str) -> str:
    return f"""CASE WHEN gold = 'NOT FOUND' THEN contains(upper({predicted}), gold)
                    ELSE contains({predicted}, {_strip_whitespace("gold")}) OR contains(gold, {_strip_whitespace(predicted)}) END"""


def _join_answer_words(words: str) -> str:
    return f"coalesce(nullif(array_to_string({words}, ' '), ''), 'NOT FOUND')"


_GENERATED_REPLY = """CASE WHEN context != '' THEN coalesce(
    list_filter(string_split(context, chr(10)), lambda line: contains(lower(line), lower(clause)))[1],
    'NOT FOUND') END"""

EXTRACTION_REQUESTS = f"""
SELECT DISTINCT article_id, para_pos, clause, '{EXTRACTION_INSTRUCTIONS}' AS system_message,
       'Clause type: ' || clause || chr(10) || chr(10) || 'Contract:' || chr(10) || context AS user_message,
       0::DOUBLE AS temperature, 500 AS max_tokens
FROM ({EVALUATION_PAIRS})"""

_GENERATED_ANSWERS = (
    f"SELECT *, coalesce({_GENERATED_REPLY}, '') AS reply FROM ({EVALUATION_PAIRS})"
)

EXTRACTED_CLAUSES = f"""
SELECT article_id, para_pos, qa_pos, clause, {is_correct("reply")} AS correct, gold[:100] AS gold,
       reply[:100] AS predicted
FROM ({_GENERATED_ANSWERS})"""

_SPAN_ANSWERS = f"""
WITH pairs AS MATERIALIZED (
    SELECT * EXCLUDE (context), row_number() OVER () AS pair_no,
           regexp_extract_all(context,
                              '{WORD_PATTERN}')[:greatest(508 - len(regexp_extract_all(question, '{WORD_PATTERN}')), 0)] AS words
    FROM ({EVALUATION_PAIRS})),
cells AS (SELECT token, generate_subscripts(embedding, 1) AS cell, unnest(embedding)::DOUBLE AS number
          FROM token_vocab WHERE {is_finite_vector("embedding", "384")}),
asked AS (SELECT question, cell, sum(number) AS total
          FROM (SELECT question, unnest(regexp_extract_all(question, '{WORD_PATTERN}')) AS word
                FROM (SELECT DISTINCT question FROM pairs))
          JOIN cells ON token = {WORD_TO_TOKEN_EXPR} GROUP BY ALL),
seen AS (SELECT pair_no, question, place, {WORD_TO_TOKEN_EXPR} AS token
         FROM (SELECT pair_no, question, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM pairs)),
weights AS (SELECT question, token, list_dot_product(totals, embedding::DOUBLE[]) AS weight
            FROM (SELECT DISTINCT question, token FROM seen)
            JOIN (SELECT question, list(total ORDER BY cell) AS totals FROM asked GROUP BY ALL) USING (question)
            JOIN (FROM token_vocab WHERE {is_finite_vector("embedding", "384")}) USING (token)),
logits AS (SELECT pair_no, place,
                  sum(weight) OVER (PARTITION BY pair_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING)
                      AS opening,
                  sum(weight) OVER (PARTITION BY pair_no ORDER BY place ROWS 5 PRECEDING) AS closing
           FROM seen LEFT JOIN weights USING (question, token)),
spans AS (SELECT pair_no, first(place ORDER BY opening DESC NULLS LAST, place) AS s,
                 first(place ORDER BY closing DESC NULLS LAST, place) AS e
          FROM logits GROUP BY pair_no HAVING max(opening) > 15 AND max(closing) > 15)
SELECT article_id, para_pos, qa_pos, clause, gold, {_join_answer_words("words[s:e]")} AS predicted
FROM pairs LEFT JOIN spans USING (pair_no)"""

EXTRACTED_SPANS = f"SELECT * EXCLUDE (gold) FROM ({_SPAN_ANSWERS})"

EXTRACTOR_COMPARISON = f"""
WITH judged AS (
    SELECT 'span' AS model, clause, {is_correct("predicted")} AS is_right FROM ({_SPAN_ANSWERS})
    UNION ALL SELECT 'llm', clause, {is_correct("reply")} FROM ({_GENERATED_ANSWERS}))
SELECT model, clause, count(is_right) AS pairs, count(*) FILTER (is_right) AS correct, avg(is_right::INT) AS accuracy
FROM (SELECT model, unnest([clause, 'ALL']) AS clause, is_right FROM judged
      UNION ALL SELECT unnest(['span', 'llm']), 'ALL', NULL)
GROUP BY ALL"""


def _first_matches_sql(requests_sql: str, key_cols: str) -> str:
    return f"""
    SELECT {key_cols}, clause, count(*)::INT AS n_pieces, min(number) FILTER (is_find) AS piece_no,
           arg_min(reply, number) FILTER (is_find) AS wording
    FROM (SELECT *, {_GENERATED_REPLY} AS reply, reply != '' AND NOT contains(upper(reply), 'NOT FOUND') AS is_find
          FROM (SELECT {key_cols}, clause, unnest(list_transform(range(0, greatest(length(text) - 800, 1), 7200),
                       lambda o: {{'number': (o // 7200)::INT, 'context': substr(text, o + 1, 8000)}}), max_depth := 2)
                FROM ({requests_sql})))
    GROUP BY ALL"""


_LONG_REQUESTS = f"""
SELECT DISTINCT article_id, para_pos, clause, context AS text FROM ({QA_EXAMPLES}) WHERE length(context) > 8000"""

LONG_CONTRACT_CLAUSES = f"""
SELECT * EXCLUDE (wording), coalesce(wording, 'NOT FOUND') AS predicted
FROM ({_first_matches_sql(_LONG_REQUESTS, "article_id, para_pos")})"""

_REVIEW_REQUESTS = f"SELECT *, unnest((SELECT list(clause) FROM clause_types)) AS clause FROM ({TYPED_DOCUMENTS})"

CONTRACT_REVIEW = f"""
SELECT corpus, filename, clause, CASE contract_type WHEN 'Unknown' THEN predicted ELSE contract_type
END AS contract_type,
       CASE contract_type WHEN 'Unknown' THEN 'model' ELSE 'title' END AS type_source, wording
FROM ({_first_matches_sql(_REVIEW_REQUESTS, "corpus, filename, contract_type")})
JOIN ({CLASSIFIED_CONTRACTS}) USING (corpus, filename)"""

_SCORED_WINDOWS = f"""
SELECT * FROM (SELECT DISTINCT * FROM span_logits) JOIN ({LABELLED_WINDOWS})
USING (article_id, para_pos, qa_pos, window_no)
WHERE {is_finite_vector("start_logits", "n_tokens")} AND {is_finite_vector("end_logits", "n_tokens")}"""

FIRST_WINDOW_ANSWERS = f"""
SELECT article_id, para_pos, qa_pos, epoch_no, opening - 1 AS start_position, closing - 1 AS end_position,
       {_join_answer_words("words[opening:closing]")} AS predicted
FROM (SELECT *, list_position(start_logits, list_max(start_logits)) AS opening,
             list_position(end_logits, list_max(end_logits)) AS closing
      FROM ({_SCORED_WINDOWS}) WHERE window_no = 0)"""

BEST_WINDOW_ANSWERS = f"""
WITH windows AS ({_SCORED_WINDOWS}),
starts AS (
    SELECT article_id, para_pos, qa_pos, epoch_no, window_no, opening,
           start_logit::DOUBLE + max(end_logit) OVER onwards AS score,
           (min((-end_logit, opening)) OVER onwards)[2] AS closing
    FROM (SELECT article_id, para_pos, qa_pos, epoch_no, window_no, context_start, n_tokens,
                 generate_subscripts(start_logits, 1) AS opening, unnest(start_logits) AS start_logit,
                 unnest(end_logits) AS end_logit FROM windows)
    WHERE opening > context_start AND opening < n_tokens
    WINDOW onwards AS (PARTITION BY article_id, para_pos, qa_pos, epoch_no, window_no ORDER BY opening DESC)),
best AS (SELECT * FROM starts QUALIFY row_number() OVER (
             PARTITION BY article_id, para_pos, qa_pos, epoch_no ORDER BY score DESC, window_no, opening) = 1),
abstentions AS (SELECT article_id, para_pos, qa_pos, epoch_no,
                       min(start_logits[1]::DOUBLE + end_logits[1]) AS null_score
                FROM windows GROUP BY ALL)
SELECT article_id, para_pos, qa_pos, epoch_no, window_no, score, null_score,
       CASE WHEN score > null_score THEN array_to_string(words[opening:closing], ' ') ELSE 'NOT FOUND' END AS predicted
FROM best JOIN windows USING (article_id, para_pos, qa_pos, epoch_no, window_no)
JOIN abstentions USING (article_id, para_pos, qa_pos, epoch_no)"""

SPAN_LOSSES = f"""
SELECT *, row_number() OVER (ORDER BY round(loss, 9), epoch_no) = 1 AS best
FROM (SELECT epoch_no, count(*) AS windows,
             avg(ln(list_sum(list_transform(start_logits, lambda x: exp(x::DOUBLE)))) - start_logits[start_position + 1]
                 + ln(list_sum(list_transform(end_logits, lambda x: exp(x::DOUBLE))))
                     - end_logits[end_position + 1]) / 2 AS loss
      FROM ({_SCORED_WINDOWS}) GROUP BY epoch_no)"""

_LATEST_REPLIES = """
SELECT model, article_id, para_pos, clause,
       first(coalesce(reply, '') ORDER BY requested_at DESC, reply_id DESC) AS predicted
FROM llm_replies WHERE status = 'ok' GROUP BY ALL"""

SCORED_REPLIES = f"""
SELECT model, article_id, para_pos, qa_pos, clause, gold, predicted, {is_correct("predicted")} AS correct,
       correct AND {_strip_whitespace("predicted")} != '' AS strict_correct
FROM ({EVALUATION_PAIRS}) JOIN ({_LATEST_REPLIES}) USING (article_id, para_pos, clause)"""

REPLY_GROUNDING = f"""
SELECT model, coalesce(clause, 'ALL') AS clause, count(*) FILTER (kind = 0) AS blank,
       count(*) FILTER (kind = 2) AS declined, count(*) FILTER (kind = 1) AS verbatim,
       count(*) FILTER (kind = 3) AS respaced, count(*) FILTER (kind = 4) AS unsupported,
       (verbatim + respaced) / nullif(verbatim + respaced + unsupported, 0) AS quote_rate
FROM (SELECT model, clause, {_strip_whitespace("predicted")} AS bare,
             CASE WHEN bare = '' THEN 0 WHEN contains(context, bare) THEN 1
                  WHEN contains(upper(bare), 'NOT FOUND') THEN 2
                  WHEN contains(regexp_replace(context, '[{WHITESPACE_CHARS}]+', ' ', 'g'),
                                regexp_replace(bare, '[{WHITESPACE_CHARS}]+', ' ', 'g')) THEN 3 ELSE 4 END AS kind
      FROM ({_LATEST_REPLIES}) JOIN ({PARAGRAPHS}) USING (article_id, para_pos) WHERE context IS NOT NULL) kinds
GROUP BY model, ROLLUP (kinds.clause)"""

REPLY_ACCURACY = f"""
SELECT model, coalesce(clause, 'ALL') AS clause, count(correct) AS pairs, avg(correct::INT) AS accuracy,
       avg(strict_correct::INT) AS strict_accuracy, count(*) FILTER (NOT correct AND gold = 'NOT FOUND') AS invented,
       count(*) FILTER (NOT correct AND contains(upper(predicted), 'NOT FOUND')) AS missed
FROM (SELECT DISTINCT model FROM llm_replies) LEFT JOIN ({SCORED_REPLIES}) judged USING (model)
GROUP BY model, ROLLUP (judged.clause) HAVING pairs > 0 OR grouping(judged.clause) = 1"""

SHARED_FAILURES = f"""
SELECT model, epoch_no, clause, count(*) AS pairs,
       count(*) FILTER (correct AND span_correct) AS both_right,
       count(*) FILTER (correct AND NOT span_correct) AS only_llm,
       count(*) FILTER (NOT correct AND span_correct) AS only_span,
       count(*) FILTER (NOT correct AND NOT span_correct) AS both_wrong
FROM (SELECT model, epoch_no, clause, correct, {is_correct("spans.predicted")} AS span_correct
      FROM ({SCORED_REPLIES}) JOIN ({FIRST_WINDOW_ANSWERS}) spans USING (article_id, para_pos, qa_pos))
GROUP BY ALL"""

PENDING_REQUESTS = f"""
SELECT model, article_id, para_pos, clause, count(DISTINCT reply_id) AS attempts,
       first(status ORDER BY requested_at DESC, reply_id DESC) AS last_status
FROM (SELECT DISTINCT unnest((SELECT list(DISTINCT model) FROM llm_replies)) AS model, article_id, para_pos, clause
      FROM ({EVALUATION_PAIRS}))
LEFT JOIN llm_replies USING (model, article_id, para_pos, clause)
GROUP BY model, article_id, para_pos, clause HAVING count(*) FILTER (status = 'ok') = 0"""

RESUMED_ANSWERS = f"""
SELECT model, article_id, para_pos, qa_pos, clause, source, answer AS predicted, {is_correct("answer")} AS correct,
       bool_or(source = 'unanswered') OVER run AND NOT bool_or(source = 'new') OVER run AS run_failed
FROM (SELECT *, CASE WHEN predicted IS NOT NULL THEN 'logged' WHEN works AND length(context) % 10 != 0 THEN 'new'
                     ELSE 'unanswered' END AS source,
             if(source = 'new', reply, predicted) AS answer
      FROM (FROM ({_GENERATED_ANSWERS}), (SELECT model, bool_or(status = 'ok') AS works FROM llm_replies GROUP BY ALL))
      LEFT JOIN ({_LATEST_REPLIES}) USING (model, article_id, para_pos, clause))
WINDOW run AS (PARTITION BY model)"""

SERVICE_OUTAGES = """
SELECT model, first(reply_id ORDER BY requested_at, reply_id) AS first_reply_id, min(requested_at) AS started_at,
       max(requested_at) FILTER (failed) AS last_failed_at,
       last(status ORDER BY requested_at, reply_id) FILTER (failed) AS last_status,
       count(*) FILTER (failed) AS failed_calls,
       count(DISTINCT (article_id, para_pos, clause)) FILTER (failed) AS requests,
       count(DISTINCT (article_id, para_pos, clause)) FILTER (NOT answered) AS unanswered,
       max(requested_at) FILTER (NOT failed) AS recovered_at
FROM (SELECT *, status != 'ok' AS failed, count(*) FILTER (status = 'ok') OVER earlier AS stretch,
             bool_or(status = 'ok') OVER (PARTITION BY model, article_id, para_pos, clause) AS answered
      FROM (SELECT DISTINCT * FROM llm_replies)
      WINDOW earlier AS (PARTITION BY model ORDER BY requested_at, reply_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY model, stretch HAVING requests >= 3"""

LANGUAGE_MODEL_COMPARISON = f"""
WITH judged AS MATERIALIZED (
    SELECT model, article_id, para_pos, qa_pos, clause, {is_correct("predicted")} AS correct
    FROM (FROM ({EVALUATION_PAIRS}), (SELECT DISTINCT model FROM llm_replies))
    LEFT JOIN ({_LATEST_REPLIES}) USING (model, article_id, para_pos, clause)),
best AS (SELECT model FROM judged GROUP BY model ORDER BY count(*) FILTER (correct) DESC, model LIMIT 1),
rival AS (SELECT article_id, para_pos, qa_pos, model AS baseline, correct AS rival_correct
          FROM judged JOIN best USING (model)),
per_article AS (
    SELECT model, baseline, article_id, coalesce(clause, 'ALL') AS clause, count(*) AS asked,
           count(correct) AS answered, count(*) FILTER (correct) AS hits, count(correct = rival_correct) AS common,
           count(*) FILTER (correct > rival_correct) AS won, count(*) FILTER (correct < rival_correct) AS lost
    FROM judged JOIN rival USING (article_id, para_pos, qa_pos)
    GROUP BY model, baseline, article_id, ROLLUP (judged.clause))
SELECT model, clause, sum(asked) AS pairs, sum(asked - answered) AS unanswered,
       sum(hits) / nullif(sum(answered), 0) AS accuracy, sum(hits) / pairs AS worst_case,
       (sum(hits) + unanswered) / pairs AS best_case, baseline, sum(common) AS shared, sum(won) AS wins,
       sum(lost) AS losses, (wins - losses) / nullif(sqrt(sum((won - lost) ** 2)), 0) AS z,
       CASE WHEN z >= 1.959963985 THEN 'better' WHEN z <= -1.959963985 THEN 'worse' ELSE 'undecided' END AS verdict
FROM per_article GROUP BY model, clause, baseline"""

# The monthly report approximates latency percentiles and distinct article counts. This query returns the exact values.
EXACT_MONTHLY_USAGE = """
SELECT model, strftime(requested_at, '%Y-%m') AS month, count(*) AS calls,
       count(*) FILTER (status != 'ok') AS failed, count(DISTINCT article_id) AS articles,
       coalesce(sum(prompt_tokens), 0) + coalesce(sum(reply_tokens), 0) AS tokens,
       list(latency_ms ORDER BY latency_ms) FILTER (status = 'ok' AND latency_ms IS NOT NULL) AS latencies
FROM (SELECT DISTINCT * FROM llm_replies) GROUP BY ALL ORDER BY model, month"""
