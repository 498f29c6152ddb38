"""Brute-force reference implementations of the conversation operators."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import pairwise
from string import whitespace

ROLES = ("user", "assistant")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def group_sorted_turns(rows: Iterable[tuple]) -> dict[int, list[tuple]]:
    """Return the sorted ``(turn, role, text)`` tuples for each conversation, with null turn numbers first."""
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for key, turns in chats.items()
    }


def trie_nodes(chats: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(chats.items()):
        path = [tuple(turns[:depth]) for depth in range(len(turns) + 1)]
        for node in path:
            members[node].append(conv_id)
        for parent, child in pairwise(path):
            children[parent].add(child)
    leaf_counts, saved, nodes = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        ids, child_nodes = members[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved[node] = sum(saved[child] for child in child_nodes) + (
            (len(ids) - 1) * len(node[-1][1]) if node else 0
        )
        terminal_hash = digest(
            ",".join(str(member) for member in ids if len(chats[member]) == len(node))
        )
        parent = members[node[:-1]][0] if node else None
        nodes.append(
            (
                ids[0],
                len(node),
                parent,
                len(ids),
                len(child_nodes),
                leaf_counts[node],
                saved[node],
                terminal_hash,
            )
        )
    return sorted(nodes)


def find_violations(turns: list[tuple]) -> list[str | None]:
    violations, seen = [], set()
    for _, role, text in turns:
        last_char = text.strip(whitespace)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        violations.append(
            next((violation for violation, applies in checks.items() if applies), None)
        )
        seen.add((role, text))
    return violations


def min_cost_repair(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Return the ``(cost, edit script, turns)`` of the minimum-cost repair.

    Uses left-to-right dynamic programming: only the cheapest partial repair ending in each role is needed.
    """

    def encode_roles(repair: tuple) -> str:
        return "".join(role[:1] or "?" for role, _ in repair[2])

    def extend_repairs(repairs: Iterable[tuple], edits: list[tuple]) -> Iterator[tuple]:
        candidates = sorted(
            tuple(old + new for old, new in zip(repair, edit))
            for repair in repairs
            for edit in edits
        )
        valid = [
            repair
            for repair in candidates
            if re.fullmatch("s?(ua)*u?", encode_roles(repair))
        ]
        return {
            encode_roles(repair)[-1:]: repair for repair in reversed(valid)
        }.values()

    def with_insertions(repairs: Iterable[tuple]) -> Iterable[tuple]:
        for _ in range(3):
            repairs = extend_repairs(
                repairs, [(0, "", ()), *((5, "I", ((role, ""),)) for role in ROLES)]
            )
        return repairs

    repairs = with_insertions([(0, "", ())])
    for (_, role, text), violation in zip(turns, find_violations(turns)):
        edits, penalty = [(2, "D", ())], 5 * (violation == "truncated")
        if violation not in ("blank", "duplicate"):
            edits += [
                (penalty, "K", ((role, text),)),
                *((1 + penalty, "R", ((new_role, text),)) for new_role in ROLES),
            ]
        repairs = with_insertions(extend_repairs(repairs, edits))
    return min(
        repair for repair in repairs if re.fullmatch("(s?(ua)+)?", encode_roles(repair))
    )


def repair_audit(turns: list[tuple]) -> tuple:
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    violations = find_violations(turns)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    cost, edit_script, repaired = min_cost_repair(turns)
    counts = map(violations.count, ("blank", "duplicate", "truncated"))
    return (
        gaps,
        *counts,
        invalid_transitions,
        cost,
        edit_script,
        digest("\n".join(map(":".join, repaired))),
    )
