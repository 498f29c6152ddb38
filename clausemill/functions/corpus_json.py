"""Strict parsing of corpus files: ``{"data": [{"title": ..., "paragraphs": [...]}]}``.

Spark's JSON reader is permissive: it ignores trailing content after the first value and coerces numbers
to strings. Such files must be rejected, so both cases are checked explicitly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clausemill.functions.common import let
from clausemill.sources.schemas import PARAGRAPHS

OK = "ok"
UNREADABLE = "unreadable"
BAD_LAYOUT = "bad_layout"

_ARTICLES_SCHEMA = f"array<struct<title: string, paragraphs: {PARAGRAPHS}>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
# Exclusive upper limit on the size of a Spark variant value.
_MAX_VALUE_BYTES = 128 << 20

# The same schema with variant leaf fields, which preserve the original JSON types.
_VARIANT_FILE_SCHEMA = """data: array<struct<
    title: variant,
    paragraphs: array<struct<
        context: variant,
        qas: array<struct<
            question: variant,
            is_impossible: variant,
            answers: array<struct<text: variant, answer_start: variant>>>>>>>>"""


def parse_corpus_file(body: Column) -> Column:
    """Parse a corpus file into ``struct<status, articles>``; ``articles`` is null unless the status is ``ok``.

    Valid files are parsed once; invalid files are parsed again to classify the error. A 128 MiB string cannot be
    parsed, so a schema mismatch in a file that large raises an error rather than rejecting a possibly valid file.
    """

    def build_result(status: str, articles: Column | None = None) -> Column:
        return F.struct(
            F.lit(status).alias("status"),
            F.lit(articles).cast(_ARTICLES_SCHEMA).alias("articles"),
        )

    def validate(parsed: Column) -> Column:
        articles = F.get(parsed["values"], 1)["data"]
        is_valid = (
            parsed["misfit"].isNull()
            & _is_single_object(parsed, body)
            & F.forall(articles, _is_article)
        )
        may_exceed_limit = parsed["misfit"].isNotNull() & (
            F.octet_length(body) >= _MAX_VALUE_BYTES
        )
        error_message = F.concat(
            F.lit("A file has a mistyped list or a string of 128 MiB: "),
            F.left(body, F.lit(200)),
        )
        is_object = let(
            _parse_with_sentinels(body),
            lambda reparsed: _is_single_object(reparsed, body),
        )
        schema_error = F.when(may_exceed_limit, F.raise_error(error_message)).otherwise(
            build_result(BAD_LAYOUT)
        )
        return (
            F.when(is_valid, build_result(OK, articles))
            .when(is_object, schema_error)
            .otherwise(build_result(UNREADABLE))
        )

    return let(_parse_with_sentinels(body, _VARIANT_FILE_SCHEMA), validate)


def _sentinel(body: Column) -> Column:
    """Derive a sentinel from the body's hash so that the body cannot spoof it."""
    return F.xxhash64(body).cast("string")


def _parse_with_sentinels(body: Column, *fields: str) -> Column:
    """Parse ``{"values": [marker, body, marker]}``. The corrupt record column ``misfit`` is null on success."""
    marker = F.concat(F.lit('{"marker":"'), _sentinel(body), F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"values":['), marker, F.lit(","), body, F.lit(","), marker, F.lit("]}")
    )
    schema = f"misfit string, `values` array<struct<{', '.join(['marker: string', *fields])}>>"
    return F.from_json(
        wrapped, schema, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    )


def _is_single_object(parsed: Column, body: Column) -> Column:
    first, payload, last = (F.get(parsed["values"], index) for index in range(3))
    return (
        payload.isNotNull()
        & (first["marker"] == last["marker"])
        & (last["marker"] == _sentinel(body))
    )


def _has_json_type(value: Column, *json_types: str) -> Column:
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID")).isin(*json_types)


def _is_article(article: Column) -> Column:
    return _has_json_type(article["title"], "STRING") & F.forall(
        article["paragraphs"], _is_paragraph
    )


def _is_paragraph(paragraph: Column) -> Column:
    return _has_json_type(paragraph["context"], "STRING") & F.forall(
        paragraph["qas"], _is_question
    )


def _is_question(qa: Column) -> Column:
    has_valid_types = _has_json_type(qa["question"], "STRING") & _has_json_type(
        qa["is_impossible"], "BOOLEAN", "VOID"
    )
    return has_valid_types & F.forall(qa["answers"], _is_answer)


def _is_answer(answer: Column) -> Column:
    return _has_json_type(answer["text"], "STRING") & _has_json_type(
        answer["answer_start"], "BIGINT"
    )
