import random
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clausemill.llm import prefix_trie
from clausemill.llm.prefix_trie import build_prefix_trie
from clausemill.llm.zfast import ZFastTrie, two_fattest
from tests.llm.brute_force import group_sorted_turns, trie_nodes
from tests.llm.builders import table, with_clashing_columns

# All chat turns in this file are synthetic test data.
SCHEMA = "conv_id long, turn long, role string, text string"


def prefixes(word: str) -> list[str]:
    return [word[: end + 1] for end in range(len(word))]


def collect_nodes(trie) -> list[tuple]:
    return sorted(map(tuple, trie.audited_nodes().drop("turn", "role").collect()))


def expected_nodes(rows: list[tuple], *empty_conv_ids: int) -> list[tuple]:
    conversations = {
        key: [turn[1:] for turn in turns]
        for key, turns in group_sorted_turns(rows).items()
        if key is not None
    }
    return trie_nodes(dict.fromkeys(empty_conv_ids, []) | conversations)


def test_two_fattest_numbers():
    for high in range(1, 70):
        for low in range(high):
            assert two_fattest(low, high) == max(
                range(low + 1, high + 1), key=lambda number: number & -number
            )


@given(st.lists(st.text("ab", max_size=24), max_size=40))
def test_locate_and_insert_return_longest_common_prefix_and_earliest_match(words):
    trie = ZFastTrie()
    for index, word in enumerate(words):
        prefix_lengths = [
            len(commonprefix([word, earlier])) for earlier in words[:index]
        ]
        max_length = max(prefix_lengths, default=0)
        expected = (
            max_length,
            prefix_lengths.index(max_length) if max_length else None,
        )
        assert (
            trie.locate(prefixes(word))
            == trie.insert(prefixes(word), index)
            == expected
        )


def test_locate_uses_logarithmic_number_of_handle_lookups():
    class ProbeCountingDict(dict):
        probes = 0

        def get(self, handle):
            self.probes += 1
            return super().get(handle)

    trie = ZFastTrie()
    for length in range(1000):
        trie.insert(prefixes("a" * length + "b"), length)
    trie.by_handle = ProbeCountingDict(trie.by_handle)
    assert (
        trie.locate(prefixes("a" * 777 + "c" * 200)) == (777, 777)
        and trie.by_handle.probes <= 10
    )


def test_edge_case_rows(spark):
    long_text = "😀" * 300_000
    rows = [
        (1, None, "user", long_text),
        (1, 0, None, None),
        (1, 5, "user", "b"),
        *[(1, 5, "user", "a")] * 2,
    ]
    rows += [
        (-3, 7, "user", long_text),
        (-3, 8, "", ""),
        (2, 0, "user", long_text + "!"),
        (None, 0, "user", long_text),
    ]
    rows += [
        (10**15, 0, "user", long_text),
        (9, 0, "user", long_text),
        (10, 0, "user", long_text),
        (4, 0, "use", "r" + long_text),
    ]
    ids_df = table(spark, [(-9,), (1,), (77,), (77,), (None,)], "conv_id long")
    trie = build_prefix_trie(
        with_clashing_columns(table(spark, rows, SCHEMA), "depth", "n_convs"), ids_df
    )
    assert collect_nodes(trie) == expected_nodes(rows, -9, 77)


def test_skewed_subtrees_and_segmented_conversation_match_reference_trie(many_tasks):
    rng = random.Random(3)
    texts = {
        n: "s" * (n % 3 > 0) + "".join(rng.choices("ab", [4, 1], k=rng.randint(1, 7)))
        for n in range(-20, 300)
    }
    texts |= {
        5: "sab" * 200,
        400: "sab" * 50 + "c",
        **dict.fromkeys(range(4000, 4200), "sab"),
    }
    rows = [
        (key, turn, "user", letter * ord(letter))
        for key in texts
        for turn, letter in enumerate(texts[key])
    ]
    trie = build_prefix_trie(
        table(many_tasks, rows, SCHEMA), batch_size=8, segment_turns=5, spread_above=100
    )
    assert collect_nodes(trie) == expected_nodes(rows)


def test_hot_subtree_is_partitioned_evenly(many_tasks):
    assigned_df = prefix_trie._assign_subtree_partitions(
        many_tasks.range(20_000).selectExpr("id AS conv_id", "'hot' AS subtree"), 128
    )
    partition_sizes = [
        row["count"] for row in assigned_df.groupBy("share").count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.3 * 20_000 / 8


@pytest.mark.parametrize("turnless", [(), (3, 1)])
def test_empty_turns_table(spark, turnless):
    ids_df = table(spark, [(conv_id,) for conv_id in turnless], "conv_id long")
    assert collect_nodes(
        build_prefix_trie(table(spark, [], SCHEMA), ids_df)
    ) == expected_nodes([], *turnless)
