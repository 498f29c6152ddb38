"""Chat requests for clause extraction and for answering questions from excerpts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clausemill.functions.text import preview
from clausemill.taxonomy import NOT_FOUND

TEMPERATURE = 0.0
MAX_TOKENS = 500
EXCERPT_LENGTH = 1_000

EXTRACTION_INSTRUCTIONS = (
    "The message names a clause type and then gives a contract. Quote that clause word for word, "
    f"with no introduction, comment or summary. Should the contract have no such clause, write {NOT_FOUND}."
)
ANSWER_INSTRUCTIONS = (
    "The message holds a question and passages from contracts. Rely on those passages and on nothing "
    "else, and name the source contract behind every statement. Where they do not settle the "
    "question, state that plainly."
)

# Templates for the two user messages and for a retrieved excerpt.
EXTRACTION_TEMPLATE = "Clause type: {}\n\nContract:\n{}"
QUESTION_TEMPLATE = "Question: {}\n\nContract excerpts:\n{}"
EXCERPT_TEMPLATE = "\n[Source: {}]\n{}\n"


def extraction_request(clause: Column, contract: Column) -> Column:
    return _build_request(
        EXTRACTION_INSTRUCTIONS, _fill_template(EXTRACTION_TEMPLATE, clause, contract)
    )


def format_question_message(question: Column, context: Column) -> Column:
    return _fill_template(QUESTION_TEMPLATE, question, context)


def build_answer_request(message: Column) -> Column:
    return _build_request(ANSWER_INSTRUCTIONS, message)


def format_excerpt(filename: Column, text: Column) -> Column:
    """Format an excerpt for a question's context. A null filename or text is treated as an empty string."""
    return _fill_template(EXCERPT_TEMPLATE, filename, preview(text, EXCERPT_LENGTH))


def flatten_request(request: Column) -> list[Column]:
    """Flatten a request into the columns ``system_message, user_message, temperature, max_tokens``."""
    return [
        request["messages"][0]["content"].alias("system_message"),
        request["messages"][1]["content"].alias("user_message"),
        request["temperature"].alias("temperature"),
        request["max_tokens"].alias("max_tokens"),
    ]


def _fill_template(template: str, first: Column, second: Column) -> Column:
    prefix, separator, suffix = map(F.lit, template.split("{}"))
    return F.concat_ws("", prefix, first, separator, second, suffix)


def _build_request(system_prompt: str, message: Column) -> Column:
    return F.struct(
        F.array(
            _build_message("system", F.lit(system_prompt)),
            _build_message("user", message),
        ).alias("messages"),
        F.lit(TEMPERATURE).alias("temperature"),
        F.lit(MAX_TOKENS).alias("max_tokens"),
    )


def _build_message(role: str, content: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), content.alias("content"))
