"""Drop lines that many documents share, such as menus and licence notices. Built-in functions only."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausemill.functions.common import let
from clausemill.llm.relational import (
    enrich_from_lookup,
    alias_columns,
    row_identity,
    salted_join,
)
from clausemill.runtime import stage


def drop_duplicate_lines(
    documents: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove every line whose key has at least ``min_chars`` characters and occurs in ``min_documents`` or more.

    Lines end at ``\\n``. A line's key is the line without ASCII white space at its ends and with A to Z in lower
    case. With ``keep_first`` the document with the smallest id keeps all its lines of that key.

    Keys are counted as 128-bit digests. Only the positions to drop travel back, so a text is shuffled once, whole.

    Returns ``documents`` (``doc_id``, ``text``) with the remaining ``text``, ``n_lines`` (before dropping) and
    ``n_dropped``. A null or empty text is one empty line and stays as it is; a text that loses all lines becomes
    empty. Rows with the same id count as one document, and so do all rows with a null id, which is never the
    smallest. Texts of any length are read whole. The two counts replace columns of the same name, and all others
    stay. An empty table gives no rows.
    """
    identity = row_identity()
    stripped = documents.select(
        *alias_columns(identity), F.posexplode(_split_lines()).alias("position", "line")
    ).withColumn("line", F.btrim("line", F.lit(whitespace)))
    keyed = stripped.where(F.length("line") >= min_chars).withColumn(
        "key", F.unhex(F.md5(_ascii_lower("line")))
    )
    occurrences = stage(keyed.drop("line"), "line-keys")

    shared = (
        occurrences.groupBy("key", "doc_id")
        .count()
        .groupBy("key")
        .agg(
            F.count("*").alias("documents"),
            F.sum("count").alias("count"),
            F.min("doc_id").alias("first_id"),
        )
        .where(F.col("documents") >= min_documents)
    )
    shared = stage(shared, "shared-lines")
    dropped = salted_join(
        occurrences, shared.select("key", "first_id"), "key", "doc_id", counts=shared
    )
    if keep_first:
        dropped = dropped.where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
    losses = dropped.groupBy(*identity).agg(
        F.collect_set("position").alias("positions")
    )
    return enrich_from_lookup(documents, losses, identity, _rebuild_text_columns)


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _ascii_lower(text: str) -> Column:
    """``lower`` is far quicker than ``translate``, and does the same as long as the text is all ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def _rebuild_text_columns(loss: Column) -> dict[str, Column]:
    def remaining(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), loss.positions)
        return F.array_join(F.transform(kept, lambda position: lines[position]), "\n")

    return {
        "text": F.when(loss.positions.isNull(), F.col("text")).otherwise(
            let(_split_lines(), remaining)
        ),
        "n_lines": F.size(_split_lines()).cast("long"),
        "n_dropped": F.coalesce(F.array_size(loss.positions), F.lit(0)).cast("long"),
    }
