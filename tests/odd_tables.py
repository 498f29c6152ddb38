"""Generate small input tables that cover many edge cases.

All data is synthetic, including the deliberately corrupted files, replies and vectors.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clausemill.taxonomy import CLAUSE_TYPES, CONTRACT_TYPES

TOPICS = {
    "Supply Agreement": ["bolts", "shipment", "pallet", "warehouse"],
    "License Agreement": ["royalty", "patent", "trademark", "grant"],
    "Sponsorship Agreement": ["stadium", "logo", "banner", "season"],
}
COMMON_WORDS = "the party shall governing law assignment Non-Compete é_1 𝐀𝐀 附件 a Ohio, (consent)".split()
OUT_OF_VOCAB_WORDS = ["Zorblat", "--", "📎", "x"]
SPACES = [" "] * 12 + [
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\x1f",
    "\x85",
    "\u2028",
    "\u3000",
    "  ",
]
QUESTIONS = [
    "Find the Governing Law clause",
    "any ANTI-ASSIGNMENT wording?",
    "Assignment or Governing Law?",
    "non-compete",
    "Who are the parties?",
    None,
]
PLACEHOLDER = "UNTITLED"
HOT_KEY_TITLE = "busy Supply Agreement"
START = datetime(2025, 1, 30)

ANSWERS = pa.list_(pa.struct({"text": pa.string(), "answer_start": pa.int64()}))
QAS = pa.list_(
    pa.struct(
        {"question": pa.string(), "is_impossible": pa.bool_(), "answers": ANSWERS}
    )
)
FLOATS = pa.list_(pa.float32())
COLUMN_TYPES = {
    "paragraphs": pa.list_(pa.struct({"context": pa.string(), "qas": QAS})),
    "bias": pa.float32(),
    **dict.fromkeys(
        ["embedding", "weights", "logits", "start_logits", "end_logits"], FLOATS
    ),
    **dict.fromkeys(["para_pos", "qa_pos", "window_no", "epoch_no"], pa.int32()),
    **dict.fromkeys(["prompt_tokens", "reply_tokens", "latency_ms"], pa.int32()),
}


def write(folder: Path) -> None:
    rng = random.Random(7)
    articles = _generate_articles(rng)
    tables = {
        "articles": articles,
        "corpus_files": _generate_corpus_files(rng, articles),
        "llm_replies": _generate_replies(rng, articles),
        "class_logits": _generate_class_logits(rng),
        "span_logits": _generate_span_logits(rng, articles),
        "stored_chunks": _generate_stored_chunks(rng, articles),
        "search_questions": _generate_search_questions(rng),
        "contract_types": [
            {"type_pos": 3 * i, "contract_type": name}
            for i, name in enumerate(CONTRACT_TYPES)
        ],
        "clause_types": [
            {"clause_pos": i - 2, "clause": name} for i, name in enumerate(CLAUSE_TYPES)
        ],
        "token_vocab": _generate_token_vocab(rng),
        "head_weights": _generate_head_weights(rng),
        "documents": _generate_documents(rng),
        "benchmark": [
            {"item_id": i, "text": text}
            for i, text in enumerate(["?", *_random_texts(rng, 4)])
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder, name, rows)


def write_table(folder: Path, name: str, rows: list[dict]) -> None:
    columns = {
        column: pa.array([row[column] for row in rows], COLUMN_TYPES.get(column))
        for column in rows[0]
    }
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")


def _random_text(rng: random.Random, n_words: int, topic: list[str] = ()) -> str:
    words = rng.choices([*COMMON_WORDS, *OUT_OF_VOCAB_WORDS, *topic], k=n_words)
    return (
        rng.choice(["", " "])
        + "".join(word + rng.choice(SPACES) for word in words)[: rng.choice([None, -1])]
    )


def _random_texts(rng: random.Random, count: int) -> list[str]:
    return [
        _random_text(rng, rng.choice([20, 70, 500]), rng.choice(list(TOPICS.values())))
        for _ in range(count)
    ]


def _generate_documents(rng: random.Random) -> list[dict]:
    texts = [None, "", "x " * 40, *_random_texts(rng, 8) * 2]
    return [{"doc_id": i, "text": text} for i, text in enumerate(texts)]


def _random_vector(rng: random.Random, bound: int = 16) -> list[float]:
    return [rng.randint(-bound, bound) / 128 for _ in range(384)]


def _corrupt_vector(rng: random.Random, vector: list[float]) -> list | None:
    truncated = vector[1:]
    return rng.choice(
        [
            None,
            [],
            truncated,
            [*truncated, math.nan],
            [None, *truncated],
            [-math.inf, *truncated],
        ]
    )


def _random_answer(rng: random.Random, context: str) -> dict | None:
    start = rng.randint(0, len(context))
    text = context[start : start + rng.choice([1, 3, 25, 150])]
    invalid_answers = [
        {"text": text, "answer_start": start + rng.randint(-30, 30)},
        {
            "text": text,
            "answer_start": rng.choice([-1, 2**40, 2**63 - 1, -(2**63), None]),
        },
        {
            "text": rng.choice([None, "", " ", "nowhere", "NOT FOUND"]),
            "answer_start": start,
        },
        None,
    ]
    return rng.choice([{"text": text, "answer_start": start}] * 6 + invalid_answers)


def _random_paragraph(
    rng: random.Random, context: str | None, questions: list[str | None]
) -> dict:
    def generate_answers(count: int) -> list:
        return [_random_answer(rng, context or "") for _ in range(count)]

    qas = [
        {
            "question": question,
            "is_impossible": rng.choice([None, False, False, True]),
            "answers": rng.choice([None, *map(generate_answers, (0, 1, 1, 2, 3))]),
        }
        for question in questions
    ]
    return {
        "context": context,
        "qas": [None] * rng.choice([0, 0, 0, 1]) + qas or rng.choice([None, []]),
    }


def _generate_articles(rng: random.Random) -> list[dict]:
    entries = []
    for label, topic in TOPICS.items():
        for corpus, count in (
            ("train", 9),
            ("test", 4 if label.startswith("Spon") else 6),
        ):
            for i in range(count):
                contexts = [
                    _random_text(rng, rng.choice([12, 40, 90]), topic)
                    for _ in range(rng.randint(1, 2))
                ]
                paragraphs = [
                    _random_paragraph(rng, context, rng.choices(QUESTIONS, k=3))
                    for context in contexts
                ]
                entries.append(
                    (
                        corpus,
                        f"firm {i}-{label.upper() if i % 3 else label}",
                        paragraphs,
                    )
                )
    entries += rng.sample(entries, 4)
    for n_words in (0, 1, 450, 451, 500, 503, 504, 510, 511, 878, 879, 1500, 3300):
        questions = [
            *QUESTIONS,
            "governing law " + "x " * 377,
            "governing law " * 190,
            "governing law " * 300,
        ]
        paragraph = _random_paragraph(
            rng,
            _random_text(rng, n_words),
            questions if n_words < 460 else QUESTIONS * 2,
        )
        entries.append(("train", f"{n_words} words License Agreement", [paragraph]))
    for n_chars in (7_200, 8_000, 8_001, 15_200, 15_201):
        context = "📎" * (n_chars - 34) + "\nassignment not found\nNon-Compete."
        entries.append(
            (
                "test",
                f"{n_chars} characters",
                [_random_paragraph(rng, context, QUESTIONS)],
            )
        )
    for title, count in (
        (PLACEHOLDER, 270),
        (HOT_KEY_TITLE, 280),
        ("blank License Agreement", 260),
    ):
        for _ in range(count):
            sizes = (
                [0]
                if title.startswith("blank")
                else [0, 0, 1, 2, 9, 30, 30] * 12 + [1_100]
            )
            questions = rng.choices(QUESTIONS, k=rng.choice([0] * 9 + [1]))
            entries.append(
                (
                    "train",
                    title,
                    [
                        _random_paragraph(
                            rng, _random_text(rng, rng.choice(sizes)), questions
                        )
                    ],
                )
            )
    empty_cases = [
        None,
        [],
        [None],
        [_random_paragraph(rng, None, QUESTIONS)],
        [_random_paragraph(rng, "", QUESTIONS)] * 2,
    ]
    entries += [
        ("train", f"hollow {i} Supply Agreement", paragraphs)
        for i, paragraphs in enumerate(empty_cases)
    ]
    for title in (
        None,
        None,
        "",
        "License_Agreement",
        "Services Agreement",
        "rare Agency Agreement",
        "éIP Agreement",
    ):
        entries.append(
            (
                rng.choice(["train", "test", "spare"]),
                title,
                [_random_paragraph(rng, _random_text(rng, 30), QUESTIONS)],
            )
        )
    ids = rng.sample(range(-5_000, 20_000), len(entries))
    return [
        {
            "article_id": article_id,
            "corpus": corpus,
            "filer_id": rng.choice([None, 1, 1, 1, 2, 3]),
            "received_at": START + timedelta(days=rng.randint(0, 3)),
            "title": title,
            "paragraphs": paragraphs,
        }
        for article_id, (corpus, title, paragraphs) in zip(ids, entries)
    ]


def _flatten_questions(articles: list[dict]) -> list[tuple[dict, str, dict]]:
    return [
        (
            {
                "article_id": article["article_id"],
                "para_pos": para_pos,
                "qa_pos": qa_pos,
            },
            paragraph["context"] or "",
            qa,
        )
        for article in articles
        for para_pos, paragraph in enumerate(article["paragraphs"] or [])
        for qa_pos, qa in enumerate(paragraph and paragraph["qas"] or [])
        if qa and qa["question"]
    ]


def _generate_corpus_files(rng: random.Random, articles: list[dict]) -> list[dict]:
    def generate_article() -> dict:
        qa = {
            "answers": [{"text": "the", "answer_start": 4, "id": 1}],
            "question": QUESTIONS[0],
        }
        qas = [
            qa | rng.choice([{}, {"is_impossible": None}, {"is_impossible": True}])
        ] * rng.randint(0, 2)
        contexts = [
            _random_text(rng, rng.choice([0, 3, 30, 950]))
            for _ in range(rng.randint(0, 2))
        ]
        paragraphs = [{"qas": qas, "context": context} for context in contexts]
        return {
            "title": f"firm {rng.randint(0, 8)}-{rng.choice([*TOPICS, 'Memo'])}",
            "paragraphs": paragraphs,
        }

    def generate_valid_body(n_articles: int) -> str:
        content = {
            "version": 1,
            "data": [generate_article() for _ in range(n_articles)],
        }
        return json.dumps(
            content, indent=rng.choice([None, 2]), ensure_ascii=n_articles < 5
        )

    bodies = [
        generate_valid_body(n_articles) for n_articles in rng.choices(range(12), k=30)
    ]
    question = {"question": "q", "answers": [{"text": "a", "answer_start": 0}]}
    valid_body = json.dumps(
        {"data": [{"title": "t", "paragraphs": [{"context": "c", "qas": [question]}]}]}
    )
    replacements = [
        ('"t"', "1"),
        ('"c"', "null"),
        ('"q"', '["q"]'),
        ("0", '"0"'),
        ("0", "0.0"),
        ("text", "Text"),
    ]
    bodies += [
        valid_body.replace(old, new)
        for old, new in [*replacements, ('"q",', '"q", "is_impossible": 0,')]
    ]
    bodies += [
        None,
        "",
        valid_body[:-1],
        valid_body + " x",
        valid_body * 2,
        f"[{valid_body}]",
        "<html>",
        "null",
    ]
    bodies += ["{}", '{"data": {}}', '{"data": [null]}']
    unchanged = [
        {"context": paragraph["context"], "qas": []}
        for paragraph in articles[1]["paragraphs"]
    ]
    bodies.append(
        json.dumps({"data": [{"title": articles[1]["title"], "paragraphs": unchanged}]})
    )
    names = [
        "_hidden.json",
        ".dot",
        "a b+c%20.json",
        "../up:é.json",
        "zipped.gz",
        "[x]*.json",
        "",
    ]
    names += [f"export-{i}.json" for i in range(len(bodies))]
    corpora = [*rng.choices(["train"] * 3 + ["test"], k=len(bodies) - 1), "train"]
    return [
        {
            "source_file": name,
            "corpus": corpus,
            "exported_at": START + timedelta(days=rng.randint(0, 5)),
            "body": body,
        }
        for name, corpus, body in zip(names, corpora, bodies)
    ]


def _generate_replies(rng: random.Random, articles: list[dict]) -> list[dict]:
    questions, rows = _flatten_questions(articles), []
    for reply_id, (key, _, qa) in enumerate(
        rng.choices(questions, k=900) + [questions[0]] * 450
    ):
        gold_answer = ((qa["answers"] or [None])[0] or {}).get(
            "text"
        ) or "Not found, sorry."
        answer_variants = [
            gold_answer,
            f"\u3000{gold_answer[:9]}\x1f",
            f"It says: {gold_answer}",
        ]
        model = rng.choice(["small", "small", "large/v=2", "", "broken"])
        rows.append(
            {
                "reply_id": reply_id,
                "model": model,
                "article_id": key["article_id"],
                "para_pos": rng.choice([key["para_pos"]] * 9 + [9]),
                "clause": rng.choice(
                    [
                        "Governing Law",
                        "Governing Law",
                        "Assignment",
                        "Non-Compete",
                        "governing law",
                    ]
                ),
                "requested_at": START
                + timedelta(days=rng.randint(0, 3), microseconds=-rng.randint(0, 1)),
                "status": (
                    "denied"
                    if model == "broken"
                    else rng.choice(["ok", "ok", "ok", "timeout", "error"])
                ),
                "reply": rng.choice(
                    [*answer_variants, None, "", "\n", "NOT FOUND", "no"]
                ),
                "prompt_tokens": rng.choice([None, 2**31 - 1, 900]),
                "reply_tokens": rng.choice([None, 20]),
                "latency_ms": rng.choice(
                    [None, rng.randint(100, 9_000), rng.randint(100, 900)]
                ),
            }
        )
    return rows + rng.choices(rows, k=150)


def _generate_class_logits(rng: random.Random) -> list[dict]:
    rows = []
    for score_id in range(400):
        label = rng.choice([*TOPICS, "Memo"])
        logits = [rng.randint(0, 2) + 2.0 * (name == label) for name in CONTRACT_TYPES]
        model = rng.choice(["first", "first", "second", "broken"])
        rows.append(
            {
                "score_id": score_id,
                "model": model,
                "epoch_no": rng.randint(1, 3),
                "filename": rng.choice([f"{rng.randint(0, 6)} {label}"] * 15 + [None]),
                "logits": (
                    _corrupt_vector(rng, logits)
                    if model == "broken" or rng.random() < 0.15
                    else logits
                ),
            }
        )
    return rows + rng.choices(rows, k=30)


def _generate_span_logits(rng: random.Random, articles: list[dict]) -> list[dict]:
    def generate_logits(n_tokens: int) -> list | None:
        values = [float(rng.randint(-6, 2)) for _ in range(n_tokens)]
        for _ in range(2):
            values[
                rng.choice(
                    [0, n_tokens - 1, rng.randrange(n_tokens), rng.randrange(n_tokens)]
                )
            ] = 5.0
        return _corrupt_vector(rng, values) if rng.random() < 0.05 else values

    rows = []
    for key, context, qa in _flatten_questions(articles):
        question_len = len(qa["question"].split())
        context_len = len(context.split())
        for window_no in range(3 if context_len > 400 else 1):
            n_tokens = (
                question_len
                + 4
                + max(
                    min(
                        508 - question_len,
                        context_len - window_no * (380 - question_len),
                    ),
                    1,
                )
            )
            for epoch_no in rng.sample([1, 2, 3], 2):
                logits = {
                    "start_logits": generate_logits(n_tokens),
                    "end_logits": generate_logits(n_tokens),
                }
                rows.append(
                    key | {"window_no": window_no, "epoch_no": epoch_no} | logits
                )
    return rows + rng.choices(rows, k=40)


def _generate_stored_chunks(rng: random.Random, articles: list[dict]) -> list[dict]:
    rows, shared_vector = {}, _random_vector(rng, 10)
    for article in articles[:30]:
        text = " ".join(
            " ".join(
                paragraph["context"] for paragraph in article["paragraphs"]
            ).split()
        )
        for offset in rng.choice([(0,), (0, 450), (0, 450, 900)]):
            vector = _random_vector(rng, 10)
            rows[f"{article['title']}_chunk_{offset}"] = {
                "text": rng.choice(
                    [text, text, text, None, "older\n[Source: inline]\n" + "📎" * 1_100]
                ),
                "filename": rng.choice([article["title"]] * 6 + [None]),
                "contract_type": rng.choice(
                    ["Supply Agreement"] * 3 + ["License Agreement", "Unknown", None]
                ),
                "embedding": rng.choice(
                    [vector] * 4
                    + [
                        shared_vector,
                        shared_vector,
                        _corrupt_vector(rng, vector),
                        [0.0] * 384,
                        _random_vector(rng, 20),
                    ]
                ),
            }
    return [{"chunk_id": chunk_id, **row} for chunk_id, row in rows.items()]


def _generate_search_questions(rng: random.Random) -> list[dict]:
    questions = [None, "", "Zorblat", "law\n[Source: asked]", "royalty", "ROYALTY"]
    questions += [_random_text(rng, 5, topic) for topic in [*TOPICS.values()] * 4]
    filters = [None, None, "Supply Agreement", "License Agreement", "supply agreement"]
    return [
        {
            "query_id": i,
            "question": question,
            "contract_type": filters[i % len(filters)],
            "asked_at": START,
        }
        for i, question in enumerate(questions)
    ]


def _generate_token_vocab(rng: random.Random) -> list[dict]:
    words = [*COMMON_WORDS, *(word for topic in TOPICS.values() for word in topic)]
    tokens = ["".join(filter(str.isalnum, word.lower())) for word in words]
    rows = [
        {"token": token, "token_id": 4 + 7 * i, "embedding": _random_vector(rng, 28)}
        for i, token in enumerate(tokens)
    ]
    rows[1]["embedding"], rows[2]["embedding"][5] = [0.5], math.nan
    return rows


def _generate_head_weights(rng: random.Random) -> list[dict]:
    rows = [
        {
            "contract_type": name,
            "bias": rng.choice([0.0, 0.25]),
            "weights": _random_vector(rng, 99),
        }
        for name in CONTRACT_TYPES
    ]
    rows[0]["bias"], rows[1]["weights"], rows[3]["weights"] = (
        math.inf,
        [9.0],
        rows[2]["weights"],
    )
    return rows
