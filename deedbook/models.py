"""Models that correct a free-text note.

A model is any picklable callable from text to text, with three optional attributes. ``concurrency`` limits the number
of in-flight requests. ``longest_pause`` is the maximum retry backoff in seconds. ``longest_outage`` is the number of
seconds the model may keep failing, without a successful response, before retries stop.

A model that sets ``concurrency`` is called concurrently from multiple threads within a task.
"""

import json
import threading
import urllib.request
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, field

Model = Callable[[str], str]

TIMEOUT_SECONDS, LONGEST_OUTAGE = 120, 300

INSTRUCTIONS = (
    "The user message is a sales agent's note on when to call a customer. Rewrite it with the same meaning and correct "
    "spelling, capitals, spacing and punctuation. Spell out abbreviations and units. Write times on the 12-hour clock "
    "with AM or PM, and keep any time zone. Reply with the rewritten note and nothing else."
)


@dataclass(frozen=True)
class ChatModel:
    """A language model behind a chat-completions endpoint. Each note is one request, with no conversation history.

    Attributes:
        url: The endpoint, which every executor must be able to reach.
        name: The model that the endpoint should use.
        concurrency: The maximum number of in-flight requests across the cluster.
        longest_pause: The maximum retry backoff, in seconds.
        longest_outage: The number of seconds without a successful response after which a run stops retrying.
        headers: Extra request headers, such as one for authorisation.
    """

    url: str
    name: str
    instructions: str = INSTRUCTIONS
    temperature: float = 0.0
    timeout: float = TIMEOUT_SECONDS
    concurrency: int = 16
    longest_pause: float = 30.0
    longest_outage: float = LONGEST_OUTAGE
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __call__(self, note: str) -> str:
        messages = [
            {"role": "system", "content": self.instructions},
            {"role": "user", "content": note},
        ]
        body = json.dumps(
            {"model": self.name, "messages": messages, "temperature": self.temperature}
        )
        request = urllib.request.Request(
            self.url,
            body.encode(),
            {"Content-Type": "application/json", **self.headers},
        )
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return json.load(response)["choices"][0]["message"]["content"]


class TimeoutModel:
    """Wraps a model that has no timeout of its own, so that requests time out after ``seconds``.

    A timed-out request cannot be cancelled, so the next call waits for it: each calling thread has at most one request
    in flight. ``concurrency`` is the fallback for a model that does not set its own.
    """

    def __init__(
        self,
        model: Model,
        seconds: float = TIMEOUT_SECONDS,
        concurrency: int | None = None,
    ):
        self.model, self.seconds = model, seconds
        self.concurrency = getattr(model, "concurrency", None) or concurrency
        self.longest_pause = getattr(model, "longest_pause", None)
        self.longest_outage = getattr(model, "longest_outage", None)
        self._thread = threading.local()

    def __reduce__(self) -> tuple:
        return TimeoutModel, (self.model, self.seconds, self.concurrency)

    def __call__(self, note: str) -> str:
        if previous_future := getattr(self._thread, "latest", None):
            previous_future.exception(self.seconds)
        self._thread.latest = future = Future()

        def call_model() -> None:
            try:
                future.set_result(self.model(note))
            except Exception as error:
                future.set_exception(error)

        threading.Thread(target=call_model, daemon=True).start()
        return future.result(self.seconds)


def trim_and_lower(note: str) -> str:
    """Trim and lower-case a note. A deterministic stub for test runs without a language model."""
    return note.strip().lower()
