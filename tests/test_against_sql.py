"""Check that every query expressible in SQL matches its reference SQL, on sample and edge-case data."""

import pytest

from clausemill.queries import (
    classify,
    classify_sql,
    corpus,
    corpus_sql,
    datasets,
    datasets_sql,
    extract,
    extract_sql,
    search,
    search_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_same_rows, run_ahead, run_sql

REFERENCE_SQL = {
    corpus.validate_corpus_files: corpus_sql.FILE_STATUSES,
    corpus.read_corpus: corpus_sql.DELIVERED_ARTICLES,
    corpus.import_articles: corpus_sql.IMPORTED_ARTICLES,
    corpus.load_contracts: corpus_sql.LOADED_CONTRACTS,
    corpus.load_named_files: corpus_sql.CONTRACTS_BY_FILE,
    corpus.merge_corpus_deliveries: corpus_sql.MERGED_CONTRACTS,
    corpus.export_corpus: corpus_sql.EXPORTED_ARTICLES,
    corpus.flatten_paragraphs: corpus_sql.PARAGRAPHS,
    corpus.flatten_questions: corpus_sql.QUESTIONS,
    corpus.assemble_documents: corpus_sql.DOCUMENTS,
    corpus.label_by_title: corpus_sql.TITLE_LABELS,
    corpus.labelled_contracts: corpus_sql.LABELLED_CONTRACTS,
    corpus.class_counts: corpus_sql.CLASS_COUNTS,
    corpus.dataset_counts: corpus_sql.DATASET_COUNTS,
    corpus.tag_clause: corpus_sql.QUESTION_TAGS,
    corpus.qa_examples: corpus_sql.QA_EXAMPLES,
    corpus.evaluation_pairs: corpus_sql.EVALUATION_PAIRS,
    corpus.first_articles: corpus_sql.FIRST_ARTICLES,
    corpus.audit_answer_offsets: corpus_sql.ANSWER_AUDIT,
    corpus.clause_register: corpus_sql.CLAUSE_REGISTER,
    corpus.clause_coverage_by_type: corpus_sql.CLAUSE_COVERAGE,
    corpus.filer_clause_profile: corpus_sql.FILER_PROFILES,
    datasets.encode_labels: datasets_sql.ENCODED_LABELS,
    datasets.stratified_split: datasets_sql.STRATIFIED_SPLIT,
    datasets.stratified_folds: datasets_sql.STRATIFIED_FOLDS,
    datasets.random_split: datasets_sql.RANDOM_SPLIT,
    datasets.grouped_split: datasets_sql.GROUPED_SPLIT,
    datasets.tokenize_contracts: datasets_sql.TOKENIZED_CONTRACTS,
    datasets.qa_windows: datasets_sql.QA_WINDOWS,
    datasets.align_spans: datasets_sql.ALIGNED_SPANS,
    datasets.prepare_classifier_dataset: datasets_sql.CLASSIFIER_DATASET,
    datasets.prepare_qa_dataset: datasets_sql.QA_DATASET,
    classify.word_ngrams: classify_sql.TERM_COUNTS,
    classify.vocabulary: classify_sql.VOCABULARY,
    classify.tfidf: classify_sql.TERM_WEIGHTS,
    classify.classify_batch: classify_sql.CLASSIFIED_CONTRACTS,
    classify.argmax_label: classify_sql.DECODED_SCORES,
    classify.checkpoint_metrics: classify_sql.CHECKPOINT_METRICS,
    classify.classification_report: classify_sql.CLASSIFICATION_REPORT,
    classify.confusion_matrix: classify_sql.CONFUSION_MATRIX,
    classify.select_best_checkpoint: classify_sql.BEST_CHECKPOINTS,
    classify.compare_classifiers: classify_sql.CLASSIFIER_COMPARISON,
    extract.extraction_prompts: extract_sql.EXTRACTION_REQUESTS,
    extract.extract_clauses: extract_sql.EXTRACTED_CLAUSES,
    extract.extract_spans: extract_sql.EXTRACTED_SPANS,
    extract.evaluate_extractors: extract_sql.EXTRACTOR_COMPARISON,
    extract.extract_long_contracts: extract_sql.LONG_CONTRACT_CLAUSES,
    extract.review_contracts: extract_sql.CONTRACT_REVIEW,
    extract.decode_span: extract_sql.FIRST_WINDOW_ANSWERS,
    extract.decode_all_windows: extract_sql.BEST_WINDOW_ANSWERS,
    extract.select_span_checkpoint: extract_sql.SPAN_LOSSES,
    extract.answer_match: extract_sql.SCORED_REPLIES,
    extract.extraction_accuracy: extract_sql.REPLY_ACCURACY,
    extract.reply_grounding: extract_sql.REPLY_GROUNDING,
    extract.compare_extractors: extract_sql.SHARED_FAILURES,
    extract.pending_extractions: extract_sql.PENDING_REQUESTS,
    extract.resume_extractions: extract_sql.RESUMED_ANSWERS,
    extract.service_outages: extract_sql.SERVICE_OUTAGES,
    extract.compare_language_models: extract_sql.LANGUAGE_MODEL_COMPARISON,
    search.chunk_words: search_sql.WORD_CHUNKS,
    search.embed_paragraphs: search_sql.PARAGRAPH_EMBEDDINGS,
    search.build_search_index: search_sql.NEW_COLLECTION,
    search.append_index: search_sql.APPENDED_COLLECTION,
    search.refresh_index: search_sql.COLLECTION_CHANGES,
    search.reembed_collection: search_sql.REEMBEDDED_COLLECTION,
    search.open_index: search_sql.COLLECTION_SUMMARY,
    search.knn_join: search_sql.NEAREST_CHUNKS,
    search.search_top_chunks: search_sql.GOVERNING_LAW_CHUNKS,
    search.filtered_search: search_sql.NEAREST_CHUNKS_OF_TYPE,
    search.search_contracts: search_sql.NEAREST_CONTRACTS,
    search.keyword_search: search_sql.KEYWORD_HITS,
    search.rag_context: search_sql.QUESTION_CONTEXTS,
    search.rag_prompts: search_sql.ANSWER_REQUESTS,
    search.rag_answer: search_sql.CITED_ANSWERS,
    search.ask_question: search_sql.SAMPLE_ANSWER,
    search.index_and_search: search_sql.NEAREST_NEW_CHUNKS,
    search.retrieval_recall: search_sql.RETRIEVAL_RECALL,
    search.evaluate_search: search_sql.SEARCH_COMPARISON,
    search.search_documents_hashed: search_sql.HASHED_SEARCH_HITS,
    streams.stream_ingest_corpus: streams_sql.INGESTED_ARTICLES,
    streams.stream_index_updates: streams_sql.DELIVERED_COLLECTION,
    streams.stream_class_counts: streams_sql.RUNNING_CLASS_COUNTS,
    streams.stream_classify_articles: streams_sql.CLASSIFIED_ARTICLES,
    streams.stream_latest_replies: streams_sql.LATEST_REPLIES,
    streams.stream_daily_accuracy: streams_sql.DAILY_ACCURACY,
    streams.stream_rag_answers: streams_sql.STREAMED_ANSWERS,
}


@pytest.fixture(scope="module")
def results(request, spark, folder):
    with run_ahead(
        request, "query", lambda query: query(spark, folder).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(folder, results, query):
    expected = run_sql(folder, REFERENCE_SQL[query])
    assert expected
    assert_same_rows(results[query].result().to_pylist(), expected)
