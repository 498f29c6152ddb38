"""Apply a supplied tokenizer to text columns."""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausemill.functions.batches import batch_udf, sizes_to_offsets, from_rows
from clausemill.models.interfaces import SpecialIds, Tokenizer
from clausemill.operators.contracts import Contracts, get_leading_text_from_parts

MAX_LENGTH = 512
_TEXTS_PER_CALL = 256


def token_summary(text: Column | str, tokenizer: Tokenizer, keep: int = 0) -> Column:
    """Return ``struct<ids, n_words, n_unknown>`` with the first ``keep`` token ids and counts for the full text."""

    def summarise_tokens(texts: pa.Array) -> pa.Array:
        all_ids = [np.asarray(ids) for ids in tokenizer.ids(texts.to_pylist())]
        fields = [
            from_rows([ids[:keep] for ids in all_ids], np.int64),
            pa.array([len(ids) for ids in all_ids]),
            pa.array(
                [np.count_nonzero(ids == tokenizer.special.unknown) for ids in all_ids]
            ),
        ]
        return pa.StructArray.from_arrays(fields, ["ids", "n_words", "n_unknown"])

    return_type = "struct<ids: array<bigint>, n_words: bigint, n_unknown: bigint>"
    return batch_udf(summarise_tokens, return_type, _TEXTS_PER_CALL)(text)


def tokenize_with_offsets(texts: Column, tokenizer: Tokenizer) -> Column:
    """Tokenize an array of texts, returning all token ids and offsets as ``array<struct<ids, starts, ends>>``."""

    def tokenize_batch(text_lists: pa.Array) -> pa.Array:
        rows = text_lists.to_pylist()
        ids, starts, ends = zip(*tokenizer.tokens(list(chain.from_iterable(rows))))
        fields = [
            from_rows(ids, np.int64),
            from_rows(starts, np.int32),
            from_rows(ends, np.int32),
        ]
        tokens = pa.StructArray.from_arrays(fields, ["ids", "starts", "ends"])
        return pa.ListArray.from_arrays(
            sizes_to_offsets([len(row) for row in rows]), tokens
        )

    return_type = (
        "array<struct<ids: array<bigint>, starts: array<int>, ends: array<int>>>"
    )
    return batch_udf(tokenize_batch, return_type, _TEXTS_PER_CALL)(texts)


def add_special_tokens(ids: Column, special_ids: SpecialIds) -> Column:
    return F.concat(
        F.array(F.lit(special_ids.start)), ids, F.array(F.lit(special_ids.separator))
    )


def padded_inputs(
    sequence: Column, n_tokens: Column, special_ids: SpecialIds, length: int
) -> dict[str, Column]:
    """Return ``input_ids`` and ``attention_mask`` columns padded to ``length``."""
    pad_length = length - n_tokens
    return {
        "input_ids": F.concat(
            sequence,
            F.array_repeat(F.lit(special_ids.padding).cast("bigint"), pad_length),
        ),
        "attention_mask": F.concat(
            F.array_repeat(F.lit(1), n_tokens), F.array_repeat(F.lit(0), pad_length)
        ),
    }


def tokenize_texts(
    texts: DataFrame, tokenizer: Tokenizer, length: int = MAX_LENGTH
) -> DataFrame:
    """Replace ``text`` with ``input_ids``, ``attention_mask`` and the pre-truncation ``n_words`` and ``n_unknown``."""
    tokenized = texts.withColumn(
        "tokens", token_summary("text", tokenizer, keep=length - 2)
    )
    ids = F.col("tokens.ids")
    inputs = padded_inputs(
        add_special_tokens(ids, tokenizer.special),
        F.size(ids) + 2,
        tokenizer.special,
        length,
    )
    return (
        tokenized.withColumns(inputs)
        .select("*", "tokens.n_words", "tokens.n_unknown")
        .drop("text", "tokens")
    )


def tokenize_contracts(
    contracts: Contracts, tokenizer: Tokenizer, length: int = MAX_LENGTH
) -> DataFrame:
    """Apply ``tokenize_texts`` to contracts, including oversized ones stored in parts."""

    def from_parts(parts: DataFrame) -> DataFrame:
        part_counts = parts.withColumn("tokens", token_summary("text", tokenizer))
        totals = part_counts.groupBy(*contracts.keys).agg(
            F.sum("tokens.n_words").alias("n_words"),
            F.sum("tokens.n_unknown").alias("n_unknown"),
        )
        leading_texts = get_leading_text_from_parts(parts, contracts.keys, length)
        return (
            tokenize_texts(leading_texts, tokenizer, length)
            .drop("n_words", "n_unknown")
            .join(totals, contracts.keys)
        )

    return contracts.derive(
        lambda whole: tokenize_texts(whole, tokenizer, length), from_parts
    )
