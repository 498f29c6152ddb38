"""Explicit schemas for the input tables. Schema inference is never used."""

PARAGRAPHS = """array<struct<
    context: string,
    qas: array<struct<
        question: string,
        is_impossible: boolean,
        answers: array<struct<text: string, answer_start: bigint>>>>>>"""

CHUNKS = "chunk_id string, text string, filename string, contract_type string, embedding array<float>"

TABLES = {
    "articles": f"""article_id bigint, corpus string, filer_id bigint, received_at timestamp_ntz,
        title string, paragraphs {PARAGRAPHS}""",
    "corpus_files": "source_file string, corpus string, exported_at timestamp_ntz, body string",
    "llm_replies": """reply_id bigint, model string, article_id bigint, para_pos int, clause string,
        requested_at timestamp_ntz, status string, reply string, prompt_tokens int, reply_tokens int,
        latency_ms int""",
    "class_logits": "score_id bigint, model string, epoch_no int, filename string, logits array<float>",
    "span_logits": """article_id bigint, para_pos int, qa_pos int, window_no int, epoch_no int,
        start_logits array<float>, end_logits array<float>""",
    "stored_chunks": CHUNKS,
    "search_questions": "query_id bigint, question string, contract_type string, asked_at timestamp_ntz",
    "contract_types": "type_pos bigint, contract_type string",
    "clause_types": "clause_pos bigint, clause string",
    "token_vocab": "token string, token_id bigint, embedding array<float>",
    "head_weights": "contract_type string, bias float, weights array<float>",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}
