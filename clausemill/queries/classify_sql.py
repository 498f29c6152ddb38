"""DuckDB reference SQL for the classification queries that do not require iterative training."""

from clausemill.queries.corpus_sql import (
    DOCUMENTS,
    LABELLED_CONTRACTS,
    TRAINING_CONTRACTS,
    title_type,
)
from clausemill.queries.datasets_sql import is_finite_vector, text_vectors_sql


def term_counts_sql(texts_query: str, key: str) -> str:
    return rf"""
    SELECT {key}, term, count(*) AS tf
    FROM (SELECT {key}, unnest(tokens || list_transform(list_zip(tokens[:-2], tokens[2:]),
                                                        lambda p: p[1] || ' ' || p[2])) AS term
          FROM (SELECT {key}, regexp_extract_all(lower(text), '[\pL\pN_]{{2,}}') AS tokens FROM ({texts_query})))
    GROUP BY ALL"""


TERM_COUNTS = term_counts_sql(LABELLED_CONTRACTS, "corpus, filename")

VOCABULARY = f"""
WITH training AS ({TRAINING_CONTRACTS})
SELECT term, row_number() OVER (ORDER BY term)::INT - 1 AS term_index, total_count, doc_freq,
       1 + ln((1 + (SELECT count(*) FROM training)) / (1 + doc_freq)) AS idf
FROM (SELECT term, sum(tf)::BIGINT AS total_count, count(*) AS doc_freq FROM ({term_counts_sql("FROM training", "filename")})
      GROUP BY term ORDER BY total_count DESC, term LIMIT 20000)"""


def term_weights_sql(texts_query: str, key: str) -> str:
    return f"""
    SELECT {key}, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY {key})) AS weight
    FROM (SELECT {key}, term, (1 + ln(tf)) * idf AS raw FROM ({term_counts_sql(texts_query, key)}) JOIN ({VOCABULARY})
          USING (term))"""


TERM_WEIGHTS = term_weights_sql(LABELLED_CONTRACTS, "corpus, filename")


def predictions_sql(texts_query: str) -> str:
    """Build SQL for the sequence classifier's ``predicted`` type and ``probability`` for each distinct ``text``."""
    return f"""
    SELECT text, names[list_position(logits, list_max(logits))] AS predicted,
           1 / list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))) AS probability
    FROM (SELECT text, list_transform(heads, lambda h: h.contract_type) AS names,
                 list_transform(heads, lambda h: h.bias + list_dot_product(h.weights::DOUBLE[], vector)) AS logits
          FROM (SELECT *, (SELECT list(h ORDER BY contract_type) FROM head_weights h
                           WHERE isfinite(bias) AND {is_finite_vector("weights", "384")}) AS heads
                FROM ({text_vectors_sql(texts_query, last_word=510)})))"""


CLASSIFIED_CONTRACTS = f"""
WITH assembled AS ({DOCUMENTS})
SELECT corpus, filename, predicted, probability FROM assembled JOIN ({predictions_sql("FROM assembled")}) USING (text)"""

DECODED_SCORES = f"""
SELECT model, epoch_no, filename, list_position(logits, list_max(logits)) - 1 AS label,
       names[label + 1] AS predicted, {title_type("filename")} AS truth
FROM (SELECT * FROM (SELECT *, (SELECT list(contract_type ORDER BY type_pos) FROM contract_types) AS names
                     FROM class_logits)
      WHERE filename IS NOT NULL AND {is_finite_vector("logits", "len(names)")}
      QUALIFY row_number() OVER (PARTITION BY model, epoch_no, filename ORDER BY score_id DESC) = 1)"""

_EVALUABLE_SCORES = f"SELECT * FROM ({DECODED_SCORES}) WHERE truth != 'Unknown'"


def _per_label_metrics_sql(predictions_query: str) -> str:
    return f"""
    SELECT model, epoch_no, name AS label, count(*) FILTER (truth = name) AS support,
           count(*) FILTER (predicted = name) AS claimed, count(*) FILTER (truth = predicted) AS hits,
           coalesce(hits / nullif(claimed, 0), 0) AS precision, coalesce(hits / nullif(support, 0), 0) AS recall,
           2 * hits / (support + claimed) AS f1
    FROM (SELECT *, unnest(list_distinct([truth, predicted])) AS name FROM ({predictions_query})) GROUP BY model, epoch_no, name"""


def _classification_scores_sql(predictions_query: str) -> str:
    return f"""
    SELECT model, epoch_no, sum(support)::BIGINT AS contracts, count(*) AS n_labels,
           sum(hits) / sum(support) AS accuracy, avg(f1) AS macro_f1
    FROM ({_per_label_metrics_sql(predictions_query)}) GROUP BY ALL"""


CHECKPOINT_METRICS = _classification_scores_sql(_EVALUABLE_SCORES)

CLASSIFICATION_REPORT = f"""
WITH lines AS ({_per_label_metrics_sql(_EVALUABLE_SCORES)})
SELECT model, epoch_no, label, precision, recall, f1, support FROM lines
UNION ALL
SELECT model, epoch_no, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM lines GROUP BY ALL
UNION ALL
SELECT model, epoch_no, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT FROM lines GROUP BY ALL
UNION ALL
SELECT model, epoch_no, 'accuracy', sum(hits) / sum(support), sum(hits) / sum(support), sum(hits) / sum(support),
       sum(support)::BIGINT FROM lines GROUP BY ALL"""

CONFUSION_MATRIX = f"""
SELECT model, epoch_no, truth, predicted, count(*) AS contracts,
       count(*) / sum(count(*)) OVER (PARTITION BY model, epoch_no, truth) AS share, min(filename) AS example
FROM ({_EVALUABLE_SCORES}) GROUP BY model, epoch_no, truth, predicted"""

BEST_CHECKPOINTS = f"""
SELECT model, epoch_no, accuracy, macro_f1, count(*) OVER (PARTITION BY model) AS n_epochs FROM ({CHECKPOINT_METRICS})
QUALIFY row_number() OVER (PARTITION BY model ORDER BY round(macro_f1, 9) DESC, epoch_no) = 1"""

CLASSIFIER_COMPARISON = f"""
WITH best AS (SELECT model, epoch_no FROM ({BEST_CHECKPOINTS})),
common AS (SELECT * FROM ({_EVALUABLE_SCORES}) JOIN best USING (model, epoch_no)
           QUALIFY count(*) OVER (PARTITION BY filename) = (SELECT count(*) FROM best))
SELECT model, epoch_no, coalesce(contracts, 0) AS contracts, accuracy, macro_f1
FROM (SELECT DISTINCT model FROM class_logits) LEFT JOIN best USING (model)
LEFT JOIN ({_classification_scores_sql("FROM common")}) USING (model, epoch_no)"""
