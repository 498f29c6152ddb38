"""Helpers for annotated answers: gold answer selection, offset validation and prediction scoring."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clausemill.functions.text import has_word, strip
from clausemill.taxonomy import NOT_FOUND


def gold_answer(answers: Column) -> Column:
    """Return the text of the first answer, or ``NOT FOUND``."""
    return F.coalesce(F.get(answers, 0)["text"], F.lit(NOT_FOUND))


def valid_answers(answers: Column, is_impossible: Column) -> Column:
    """Return answers with a non-null text and offset, or an empty array if the question is marked impossible."""
    complete = F.filter(
        answers,
        lambda answer: answer["text"].isNotNull() & answer["answer_start"].isNotNull(),
    )
    return F.when(is_impossible | answers.isNull(), F.array()).otherwise(complete)


def is_not_found_reply(reply: Column) -> Column:
    return F.upper(reply).contains(NOT_FOUND)


def matches_gold(gold: Column, predicted: Column, reject_empty: bool = False) -> Column:
    """Check whether a prediction matches the gold answer.

    If the gold answer is ``NOT FOUND``, the prediction must say so. Otherwise either string, stripped, must be
    a substring of the other. A blank prediction is a substring of everything; set ``reject_empty`` to reject it.
    """
    is_substring_match = predicted.contains(strip(gold)) | gold.contains(
        strip(predicted)
    )
    is_correct = F.when(gold == NOT_FOUND, is_not_found_reply(predicted)).otherwise(
        is_substring_match
    )
    return is_correct & has_word(predicted) if reject_empty else is_correct


def nearest_occurrence(context: Column, text: Column, offset: Column) -> Column:
    """Return the 0-based position of ``text`` nearest to ``offset``, or null. Ties go to the earlier match."""
    text_length = F.length(text)
    origin = F.least(F.greatest(offset, F.lit(0)), F.octet_length(context)).cast("int")
    next_match = F.position(text, context, origin + 1) - 1
    prefix = F.substring(context, 1, origin + text_length)
    reverse_position = F.position(F.reverse(text), F.reverse(prefix))
    prev_match = F.length(prefix) - reverse_position - text_length + 1
    return (
        F.when(next_match == origin, next_match)
        .when(
            (reverse_position > 0)
            & ((next_match < 0) | (origin - prev_match <= next_match - origin)),
            prev_match,
        )
        .when(next_match >= 0, next_match)
        .cast("bigint")
    )
