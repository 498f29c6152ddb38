"""Tag text with the first match from an ordered keyword list."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clausemill.functions.common import typed_literal, let
from clausemill.taxonomy import UNKNOWN


def first_keyword(
    text: Column | str, keywords: Sequence[str], whole_words: bool = False
) -> Column:
    """Return the first keyword, in list order, found in the text (case-insensitive), or null if none matches.

    Substring matching is the default, so "Sponsorship Agreement" matches "IP Agreement".
    With ``whole_words``, a match must not be adjacent to a letter or number.
    """
    entries = typed_literal(
        [
            {
                "name": name,
                "lowered": name.lower(),
                "bounded": rf"(?<![\p{{L}}\p{{N}}]){re.escape(name.lower())}(?![\p{{L}}\p{{N}}])",
            }
            for name in keywords
        ],
        f"array<struct<name: string, lowered: string{', bounded: string' if whole_words else ''}>>",
    )

    def find_first_match(lower_text: Column) -> Column:
        def is_match(entry: Column) -> Column:
            has_keyword = lower_text.contains(entry["lowered"])
            return (
                has_keyword & F.regexp_like(lower_text, entry["bounded"])
                if whole_words
                else has_keyword
            )

        return F.get(F.filter(entries, is_match), 0)["name"]

    return let(F.lower(text), find_first_match)


def title_type(
    title: Column | str, contract_types: Sequence[str], whole_words: bool = False
) -> Column:
    """Return the contract type found in the title, or ``Unknown``."""
    return F.coalesce(first_keyword(title, contract_types, whole_words), F.lit(UNKNOWN))
