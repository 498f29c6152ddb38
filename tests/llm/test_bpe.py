import os
import random
from collections import Counter
from string import ascii_letters

import numpy as np
import pytest
from tokenizers import Tokenizer

from clausemill.llm.bpe import (
    Transducer,
    Vocabulary,
    decode_tokens,
    encode_texts,
    load_vocabulary,
    round_trip,
    compute_lookahead,
)
from tests.compare import collect_dicts
from tests.llm.builders import (
    has_own_columns,
    get_physical_plan,
    table,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *(
        "'s",
        "'t",
        "'re",
        "'ve",
        "'m",
        "'ll",
        "'d",
        "'",
        "'S",
        "l",
        "e",
        "the",
        "The",
        "aaaa",
        "1",
        "2025",
        "½",
        "Ⅷ",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x00",
        "\u00ad",
        "\ufeff",
    ),
    *(
        "é",
        "e\u0301",
        "ß",
        "漢字",
        "हिन्दी",
        "😀",
        "𝔘",
        ".",
        "...",
        "=====",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        "<",
    ),
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.mark.parametrize("window, count", [(1, 60), (7, 400), (1 << 20, 20_000)])
def test_tokens_match_reference_for_any_window_size(
    spark, vocabulary, library, window, count
):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)
    ]
    for row in collect_dicts(
        round_trip(table(spark, list(enumerate(texts))), vocabulary, window)
    ):
        assert (
            row["token_ids"]
            == library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        )
        assert row["decoded"] == texts[row["doc_id"]]


def test_pretokenization_matches_reference_across_code_points(
    spark, vocabulary, library
):
    code_points = [
        code_point for code_point in range(0x32400) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[start::16])
        for start in range(16)
    ]
    for row in collect_dicts(
        encode_texts(table(spark, list(enumerate(texts))), vocabulary)
    ):
        assert row["token_ids"] == library.encode(texts[row["doc_id"]]).ids


@pytest.mark.parametrize(
    "letters", ["a", "ab", "etaoinshr", "-=_*", "ÃÂ", "0123456789"]
)
def test_streams_long_word_with_bounded_buffer(vocabulary, library, letters):
    word = "".join(random.Random(0).choices(letters, k=12 * vocabulary.lookahead))
    data = np.frombuffer(word.encode(), np.uint8)
    transducer = Transducer(vocabulary)
    emitted = []
    for start in range(0, len(data), 97):
        chunk = data[start : start + 97]
        emitted += transducer.feed(
            chunk, np.zeros(len(chunk), bool), start + 97 >= len(data)
        ).tolist()
        assert len(transducer.pending) < vocabulary.lookahead + vocabulary.lengths.max()
    assert emitted == library.encode(word).ids


def test_multi_megabyte_word_matches_reference(spark, vocabulary, library):
    word = "".join(random.Random(0).choices(ascii_letters, k=2_200_000))
    [row] = collect_dicts(round_trip(table(spark, [(1, word)]), vocabulary))
    assert row["token_ids"] == library.encode(word).ids and row["decoded"] == word


def test_lookahead_covers_chained_merges():
    # "abcd" tokenizes as ab|cd but "abcde" as a|bc|de: appending a letter changes the token four letters back.
    assert compute_lookahead([["d", "e"], ["c", "d"], ["b", "c"], ["a", "b"]]) == 4
    assert compute_lookahead([["a", "b"], ["b", "c"], ["c", "d"], ["d", "e"]]) == 1
    assert compute_lookahead([["b", "c"], ["bc", "d"], ["a", "bcd"]]) == 3
    with pytest.raises(ValueError):
        compute_lookahead([["ab", "c"], ["a", "b"]])


@pytest.mark.parametrize("window", [1, 1000])
def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library, window):
    rng = random.Random(2)
    id_lists = [
        [
            rng.randrange(rng.choice([256, 256, 50_300]))
            for _ in range(rng.randint(0, 30))
        ]
        for _ in range(500)
    ]
    rows = [*enumerate(id_lists), (500, None), (501, [None, -1, 64, 50256])]
    decoded = decode_tokens(
        table(spark, rows, "doc_id long, token_ids array<int>"), vocabulary, window
    )
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a<|endoftext|>",
    ]
    assert dict(decoded.collect()) == dict(enumerate(expected))


def test_handles_edge_case_rows(spark, vocabulary, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a long text " * 250_000),
    ]
    encoded = encode_texts(
        with_clashing_columns(table(spark, rows), "token_ids"), vocabulary
    )
    actual = collect_dicts(encoded)
    assert Counter((row["doc_id"], *row["token_ids"]) for row in actual) == Counter(
        (doc_id, *library.encode(text or "").ids) for doc_id, text in rows
    )
    assert all(map(has_own_columns, actual)) and "Exchange" not in get_physical_plan(
        encoded
    )
    assert round_trip(table(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")
