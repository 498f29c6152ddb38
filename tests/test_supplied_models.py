"""Test the adapters for subword tokenizers, ONNX networks and hosted chat models."""

import io
import json
import urllib.request

import numpy as np
import pytest

from clausemill.functions.text import SlidingWindow
from clausemill.models.hosted import HostedGenerator
from clausemill.models.interfaces import SpecialIds
from clausemill.models.pretrained import (
    OnnxClassifier,
    OnnxEncoder,
    OnnxSpanModel,
    SubwordTokenizer,
)
from clausemill.operators.inference import classify_texts, extract_spans, embed_text
from clausemill.operators.questions import get_clause_paragraphs
from tests.builders import article, make_df, qa, collect_tuples

WORDPIECE_VOCAB = [
    "[CLS]",
    "[PAD]",
    "[SEP]",
    "[UNK]",
    "assign",
    "##ment",
    "Oh",
    "##io",
    "law",
    "governs",
    ".",
]
SPECIAL_IDS = SpecialIds(separators=1)


@pytest.fixture
def tokenizer(tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    wordpiece = tokenizers.Tokenizer(
        tokenizers.models.WordPiece(
            {token: i for i, token in enumerate(WORDPIECE_VOCAB)}
        )
    )
    wordpiece.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    wordpiece.save(str(tmp_path / "tokenizer.json"))
    return SubwordTokenizer(tmp_path / "tokenizer.json", SPECIAL_IDS)


def message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode a Protocol Buffers message, supporting only what is needed to write an ONNX file."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_field(tag: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(tag * 8) + encode_varint(value)
        return (
            encode_varint(tag * 8 + 2)
            + encode_varint(len(value))
            + (value.encode() if isinstance(value, str) else value)
        )

    return b"".join(encode_field(*field) for field in fields)


def build_lookup_network(path, equation: str, *tables: np.ndarray):
    """Write an ONNX model with one output per table: an embedding lookup by token ID followed by an einsum."""
    pytest.importorskip("onnxruntime")
    graph = [
        (2, "lookup"),
        (11, message((1, "input_ids"), (2, message((1, message((1, 7))))))),
    ]
    for i, table in enumerate(tables):
        shape = [(1, size) for size in table.shape]
        equation_attr = message((1, "equation"), (4, equation), (20, 3))
        graph += [
            (
                5,
                message(
                    *shape, (2, 1), (8, f"table{i}"), (9, table.astype("<f4").tobytes())
                ),
            ),
            (
                1,
                message(
                    (1, f"table{i}"), (1, "input_ids"), (2, f"rows{i}"), (4, "Gather")
                ),
            ),
            (
                1,
                message(
                    (1, f"rows{i}"),
                    (2, f"output{i}"),
                    (4, "Einsum"),
                    (5, equation_attr),
                ),
            ),
            (12, message((1, f"output{i}"), (2, message((1, message((1, 1))))))),
        ]
    path.write_bytes(message((1, 8), (8, message((2, 17))), (7, message(*graph))))
    return path


def one_hot_table(*target_tokens: str) -> np.ndarray:
    return np.array(
        [[token == target for target in target_tokens] for token in WORDPIECE_VOCAB],
        float,
    )


def test_onnx_classifier_predicts_labels(spark, tokenizer, tmp_path):
    classifier = OnnxClassifier(
        build_lookup_network(
            tmp_path / "c.onnx", "btk->bk", one_hot_table("law", "Oh")
        ),
        ["legal", "place"],
    )
    texts = make_df(
        spark, [(1, "law law Ohio"), (2, "Ohio"), (3, "")], "id int, text string"
    )
    predictions = classify_texts(texts, tokenizer, classifier)
    assert collect_tuples(predictions, "id", "predicted") == [
        (1, "legal"),
        (2, "place"),
        (3, "legal"),
    ]


def test_onnx_span_model_extracts_answers(spark, tokenizer, tmp_path):
    model = OnnxSpanModel(
        build_lookup_network(
            tmp_path / "s.onnx",
            "btk->bt",
            one_hot_table("Oh"),
            one_hot_table("governs"),
        ),
        SPECIAL_IDS,
    )
    rows = [
        article(i, "t", context, qa("assignment"))
        for i, context in enumerate([". Ohio law governs.", "law"])
    ]
    answers = extract_spans(
        get_clause_paragraphs(make_df(spark, rows, "articles")), tokenizer, model
    )
    assert collect_tuples(answers, "article_id", "predicted") == [
        (0, "Ohio law governs"),
        (1, "NOT FOUND"),
    ]


def test_onnx_encoder_embeds_text_longer_than_its_window(spark, tokenizer, tmp_path):
    encoder = OnnxEncoder(
        build_lookup_network(
            tmp_path / "e.onnx", "btk->btk", one_hot_table("law", ".")
        ),
        tokenizer,
        2,
        length=4,
    )
    texts = make_df(spark, [("law law law . . . .",), ("",)], "text string")
    assert collect_tuples(texts.select(embed_text("text", encoder))) == [
        ([0, 0],),
        (pytest.approx([0.6, 0.8]),),
    ]


def test_hosted_generator_posts_chat_request(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.StringIO('{"choices": [{"message": {"content": "Ohio law"}}]}')

    # The URL, API key and chat messages are dummy values.
    monkeypatch.setenv("CHAT_KEY", "not-a-real-key")
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    messages = [{"role": "user", "content": "Which law?"}]
    assert (
        HostedGenerator("https://chat.invalid/v1", "small", "CHAT_KEY").reply(
            messages, 0, 500
        )
        == "Ohio law"
    )
    assert json.loads(sent_requests[0].data) == {
        "model": "small",
        "messages": messages,
        "temperature": 0,
        "max_tokens": 500,
    }
    assert sent_requests[0].get_header("Authorization") == "Bearer not-a-real-key"
