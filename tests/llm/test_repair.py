import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clausemill.llm import cyk
from clausemill.llm.repair import (
    audit_repairs,
    repair_conversations,
    explode_repaired_turns,
)
from tests.llm.brute_force import (
    min_cost_repair,
    digest,
    group_sorted_turns,
    repair_audit,
)
from tests.llm.builders import get_physical_plan, table, with_clashing_columns

# All chat turns in this file are synthetic, deliberately malformed test data.
SCHEMA = "conv_id long, turn long, role string, text string"
LETTERS = "suaoSUAOx"


def collect_audits(repairs_df) -> dict:
    return {row[0]: row[1:] for row in audit_repairs(repairs_df).collect()}


def expected_audits(rows: list[tuple]) -> dict:
    return {
        conv_id: repair_audit(turns)
        for conv_id, turns in group_sorted_turns(rows).items()
    }


def brute_force_min_edit_script(symbols: str) -> tuple[int, str]:
    insertions = [(5 * len(roles), "I" * len(roles), roles) for roles in ("", "u", "a")]
    choices = [insertions]
    for symbol in symbols:
        penalty = 5 * symbol.isupper()
        keep_options = [
            (penalty, "K", symbol.lower()),
            (1 + penalty, "R", "u"),
            (1 + penalty, "R", "a"),
        ]
        choices += [[(2, "D", ""), *keep_options * (symbol != "x")], insertions]
    scripts = (zip(*script) for script in product(*choices))
    is_well_formed = re.compile("(s?(ua)+)?").fullmatch
    return min(
        (sum(costs), "".join(ops))
        for costs, ops, roles in scripts
        if is_well_formed("".join(roles))
    )


@settings(deadline=None)
@given(st.text(LETTERS, max_size=3))
def test_parser_returns_min_cost_edit_script(symbols):
    assert cyk.Parser().parse(f"^{symbols}$") == {
        cyk.START_SYMBOL: brute_force_min_edit_script(symbols)
    }


@settings(deadline=None, max_examples=40)
@given(st.text(LETTERS, min_size=10, max_size=25), st.integers(1, 12))
def test_parse_result_is_independent_of_chart_width(symbols, width):
    assert cyk.Parser(chart_turns=width).parse(symbols) == cyk.Parser(
        chart_turns=len(symbols)
    ).parse(symbols)


def test_edit_costs_determine_repair_operations(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 3, "assistant", "Hello!")]
    rows += [
        (2, 0, "user", "Hi."),
        (2, 1, "user", "Well?\t"),
        (2, 2, "user", "Hi."),
        (2, 3, "assistant", "Cut of"),
    ]
    repairs_df = repair_conversations(table(spark, rows, SCHEMA))
    assert get_physical_plan(repairs_df).count("Exchange") == 1
    assert collect_audits(repairs_df) == {
        1: (2, 0, 0, 0, 1, 1, "RK", digest("user:Be brief.\nassistant:Hello!")),
        2: (0, 0, 1, 1, 2, 5, "KRDD", digest("user:Hi.\nassistant:Well?\t")),
    }
    [repaired] = repair_conversations(
        table(spark, rows[:2], SCHEMA), cyk.EditCosts(rerole=9, delete=9)
    ).collect()
    expected = [
        ("system", "Be brief.", "K", 0),
        ("user", "", "I", None),
        ("assistant", "Hello!", "K", 3),
    ]
    assert list(map(tuple, repaired.turns)) == expected


def test_edge_case_rows(spark):
    rows = [
        (1, None, "user", "First."),
        (1, 4, None, "No role."),
        (1, 9, "user", None),
        (1, 9, "assistant", " \v\r\n"),
    ]
    rows += [
        (2, 0, "user", "b."),
        *[(2, 0, "user", "a.")] * 2,
        (3, None, "system", "Alone."),
        (3, None, "", "\xa0"),
    ]
    rows += [
        (None, -5, "usher", "long " * 200_000 + "?"),
        (None, 2**40, "User", "Capital."),
    ]
    rows += [(4, 0, "^", "."), (4, 1, "$", ".")]
    turns_df = with_clashing_columns(
        table(spark, rows, SCHEMA), "cost", "audit", "fault", "turns"
    )
    assert collect_audits(repair_conversations(turns_df)) == expected_audits(rows)
    assert collect_audits(repair_conversations(table(spark, [], SCHEMA))) == {}


def test_chunked_repair_matches_whole_conversation_repair(many_tasks):
    rng = random.Random(5)

    def make_turn(conv_id: int | None, position: int) -> tuple:
        role = rng.choice(
            [["user", "assistant"][position % 2]] * 4
            + ["system", "user", "assistant", "tool"]
        )
        return (
            conv_id,
            position + rng.randint(0, 1),
            role,
            rng.choice([f"{position}."] * 6 + [f"{position}", "", "Again."]),
        )

    lengths = {conv_id: conv_id % 14 + 1 for conv_id in range(150)} | {None: 40, 7: 500}
    rows = [
        make_turn(conv_id, position)
        for conv_id, length in lengths.items()
        for position in range(length)
    ]
    repairs_df = repair_conversations(table(many_tasks, rows, SCHEMA), turns_per_part=9)
    assert collect_audits(repairs_df) == expected_audits(rows)
    repaired = group_sorted_turns(
        explode_repaired_turns(repairs_df)
        .select("conv_id", "turn", "role", "text")
        .collect()
    )
    for conv_id, turns in group_sorted_turns(rows).items():
        assert repaired.get(conv_id, []) == [
            (position, *turn) for position, turn in enumerate(min_cost_repair(turns)[2])
        ]


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError):
        cyk.EditCosts(insert=0)
