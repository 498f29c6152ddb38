"""Rule-based generators that need no external service, for dry runs and as baselines."""

from clausemill.taxonomy import NOT_FOUND

_CONTRACT_HEADING = "\n\nContract:\n"


class ClauseLineGenerator:
    """Answers an extraction request with the first contract line that mentions the clause type."""

    name = "clause-line"

    def reply(
        self, messages: list[dict[str, str]], temperature: float, max_tokens: int
    ) -> str | None:
        heading, _, contract = messages[-1]["content"].partition(_CONTRACT_HEADING)
        if not contract:
            return None
        clause = heading.removeprefix("Clause type: ").lower()
        return next(
            (line for line in contract.split("\n") if clause in line.lower()), NOT_FOUND
        )


class FlakyGenerator(ClauseLineGenerator):
    """Replies like ``ClauseLineGenerator`` when it works, for rehearsing retries and restarts.

    The last digit of the contract's length decides: with 0 every call fails, and with 1 or 2 a call fails unless it
    repeats the one before. A service that ``is_down`` fails every call.
    """

    def __init__(self, name: str = "unreliable", is_down: bool = False):
        self.name, self.is_down = name, is_down
        self._refused = None

    def reply(
        self, messages: list[dict[str, str]], temperature: float, max_tokens: int
    ) -> str | None:
        last_digit = len(messages[-1]["content"].partition(_CONTRACT_HEADING)[2]) % 10
        is_retry, self._refused = messages == self._refused, None
        if self.is_down or last_digit == 0 or (last_digit <= 2 and not is_retry):
            self._refused = messages
            raise ConnectionError(f"{self.name} did not reply.")
        return super().reply(messages, temperature, max_tokens)


class SourceListGenerator:
    """Answers a question by listing the distinct sources of its excerpts."""

    name = "source-list"

    def reply(
        self, messages: list[dict[str, str]], temperature: float, max_tokens: int
    ) -> str | None:
        lines = messages[-1]["content"].split("\n")
        return (
            " ".join(
                dict.fromkeys(line for line in lines if line.startswith("[Source: "))
            )
            or None
        )
