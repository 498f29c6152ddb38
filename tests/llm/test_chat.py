import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clausemill.llm.chat import ChatTemplate, audit_chats, format_chats, parse_turns
from tests.compare import collect_dicts
from tests.llm.builders import runs_python, table, with_clashing_columns

# All chat turns in this file are synthetic test data.
SCHEMA = "conv_id long, turn long, role string, text string"


def expected_audit(conv_id: int | None, turns: list[tuple[str, str]]) -> dict:
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return {
        "conv_id": conv_id,
        "n_turns": len(turns),
        "turns_sha256": sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest(),
        "loss_chars": len(loss_text),
        "loss_sha256": sha256(loss_text.encode()).hexdigest(),
    }


def collect_audits(formatted, template: ChatTemplate = ChatTemplate()) -> dict:
    return {
        row["conv_id"]: row
        for row in collect_dicts(
            audit_chats(formatted, template).drop("formatted_chars")
        )
    }


def test_consecutive_same_role_turns_share_header_and_loss_is_assistant_only(spark):
    rows = [
        (1, 2, "assistant", "a </turn> b"),
        (1, 0, "user", r"😀 1 < 2 \n"),
        (1, 1, "assistant", "yes"),
    ]
    formatted = format_chats(table(spark, rows, SCHEMA))
    [chat] = formatted.collect()
    assert (
        chat.text
        == "<turn>user<say>😀 1 < 2 \\n</turn>\n<turn>assistant<say>yes<more>a <\\/turn> b</turn>\n"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "yes",
        r"a <\/turn> b",
    ]
    assert not runs_python(audit_chats(formatted))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST ", "[: ", "[+]", "[/INST]")]
)
def test_texts_and_roles_containing_markers_round_trip(spark, template):
    rng = random.Random(1)
    markers = list(vars(template).values())
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        markers[0][0],
        "\\",
        "\\",
        "\n",
        "$1",
        "é",
        "### Assistant:",
    ]

    def make_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    chats = {
        conv_id: [
            (rng.choice(["user", "assistant", "assistant", make_text()]), make_text())
            for _ in range(conv_id % 9 + 1)
        ]
        for conv_id in range(400)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in chats.items()
        for index, turn in enumerate(turns)
    ]
    formatted = format_chats(table(spark, rows, SCHEMA), template)
    parsed = formatted.select("conv_id", parse_turns(F.col("text"), template)).collect()
    assert {conv_id: list(map(tuple, turns)) for conv_id, turns in parsed} == chats
    assert collect_audits(formatted, template) == {
        conv_id: expected_audit(conv_id, turns) for conv_id, turns in chats.items()
    }


def test_handles_edge_case_rows_and_long_conversation(spark):
    long_chat = [(["user", "assistant"][n % 2], f"turn {n}") for n in range(5000)]
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        *[(1, 1, "user", "a")] * 2,
    ]
    rows += [
        (None, 0, "assistant", "long " * 200_000),
        *((2, n - 3, *turn) for n, turn in enumerate(long_chat)),
    ]
    formatted = format_chats(with_clashing_columns(table(spark, rows, SCHEMA)))
    assert formatted.where("conv_id = 2").count() == 5
    assert collect_audits(formatted) == {
        1: expected_audit(
            1, [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
        ),
        2: expected_audit(2, long_chat),
        None: expected_audit(None, [("assistant", "long " * 200_000)]),
    }


def test_output_is_independent_of_part_size_and_turn_numbering(many_tasks):
    rng = random.Random(2)
    turns = [
        (rng.choice(["user", "assistant", "assistant"]), f"text {index}")
        for index in range(40)
    ]
    numberings = {1: range(40), 2: range(1010, 1050), 3: range(0, 40 * 5000, 5000)}
    rows = [
        (conv_id, number, *turn)
        for conv_id in numberings
        for number, turn in zip(numberings[conv_id], turns)
    ]
    rows += [(4, None, "assistant", "again")] * 7
    outputs = []
    for turns_per_part in (1, 3, 1024):
        texts, spans = defaultdict(str), defaultdict(list)
        for part in sorted(
            format_chats(
                table(many_tasks, rows, SCHEMA), turns_per_part=turns_per_part
            ).collect()
        ):
            assert part.text.count("text ") + part.text.count("again") <= turns_per_part
            offset = len(texts[part.conv_id])
            spans[part.conv_id] += [
                (offset + start, offset + end) for start, end in part.loss_spans
            ]
            texts[part.conv_id] += part.text
        outputs.append((texts, spans))
    assert outputs[0] == outputs[1] == outputs[2]
    assert texts[1] == texts[2] == texts[3] and texts[4].count("<turn>") == 1


def test_handles_empty_input(spark):
    assert collect_audits(format_chats(table(spark, [], SCHEMA))) == {}


@pytest.mark.parametrize(
    "markers",
    [("### ", "#:", "#+", "#."), ("<a", "<ab", "<c", "<d"), ("<a", "[b", "<c", "<d")],
)
def test_rejects_unparseable_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
