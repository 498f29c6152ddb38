"""Helpers for writing column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a typed array or map literal, which may be empty or nested. Catalyst constant-folds it."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` references it repeatedly inside array functions."""
    return F.transform(F.array(value), body)[0]


def ordered_concat(separator: str, text: Column | str, order_by: list[str]) -> Column:
    """Aggregate a group's texts by sorting on ``order_by`` and concatenating with ``separator``."""
    text = F.col(text) if isinstance(text, str) else text
    return F.concat_ws(
        separator,
        F.sort_array(F.collect_list(F.struct(*order_by, text.alias("text"))))["text"],
    )
