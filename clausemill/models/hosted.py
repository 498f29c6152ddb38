"""A generator for hosted language models that expose the common chat completions API."""

import json
import os
import urllib.request


class HostedGenerator:
    """Posts each request to ``url``. Errors propagate to the jobs, which handle retries and limit concurrency.

    The API key is read on the executor from the environment variable named by ``key_variable``, so it never
    appears in a query plan or a stored table.
    """

    def __init__(
        self, url: str, model: str, key_variable: str, timeout_seconds: float = 60.0
    ):
        self.url = url
        self.name = model
        self.key_variable = key_variable
        self.timeout_seconds = timeout_seconds

    def reply(
        self, messages: list[dict[str, str]], temperature: float, max_tokens: int
    ) -> str | None:
        body = {
            "model": self.name,
            "messages": messages,
            "temperature": temperature,
            "max_tokens": max_tokens,
        }
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        request.add_unredirected_header(
            "Authorization", f"Bearer {os.environ[self.key_variable].strip()}"
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]
