"""Send a task's calls in dependency order with rate limiting, and classify the responses."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

from trialsync.functions.times import utc_now
from trialsync.operators.remote_calls import validate_connection_count
from trialsync.plans.creation.outbox import CALL_KEY
from trialsync.sources.remote import Client, NotSent, Response

# Maximum number of studies or imports whose requests a task buffers at a time.
MAX_CONCURRENT_SUBJECTS = 256

# Outcomes where CDMS returned no result for the call, and outcomes that are conclusive.
UNANSWERED_OUTCOMES = ("NOT_SENT", "SESSION_EXPIRED")
TERMINAL_OUTCOMES = ("DELIVERED", "REFUSED")


@dataclass(frozen=True)
class RateLimits:
    """Rate limits for CDMS calls, shared across all connections."""

    calls_per_second: float = 1.0
    connections: int = 4
    verify_after_seconds: float = 3.0
    wave_seconds: float = 900.0

    def __post_init__(self):
        validate_connection_count(self.connections)
        if self.calls_per_second <= 0 or self.wave_seconds <= 0:
            raise ValueError("calls_per_second and wave_seconds must be positive")

    def calls_per_commit(self) -> int:
        """Return the number of calls sent in ``wave_seconds``, before responses are committed."""
        return max(int(self.calls_per_second * self.wave_seconds), 1)


def classify_response(response: Response) -> str:
    """Map a response to a call outcome. Only a single complete JSON object confirms delivery."""
    if isinstance(response, NotSent):
        return "NOT_SENT"
    if response.session_expired():
        return "SESSION_EXPIRED"
    if (
        response.status is None
        or response.status in (408, 429)
        or response.status >= 500
    ):
        return "RETRY"
    if response.status >= 400 or "errors" in response.document():
        return "REFUSED"
    return (
        "DELIVERED"
        if response.status == 200 and response.is_object()
        else "UNCONFIRMED"
    )


class _Connection:
    def __init__(self, client: Client, pace: RateLimits):
        self._client = client
        self._pace = pace
        self._last_call = time.monotonic()

    def send(self, call: dict) -> Response:
        interval = self._pace.connections / self._pace.calls_per_second
        delay = self._last_call + interval - time.monotonic()
        if call["call_kind"] == "verify":
            delay = max(delay, self._pace.verify_after_seconds)
        if delay > 0:
            time.sleep(delay)
        self._last_call = time.monotonic()
        idempotency_key = "-".join(call[name] for name in CALL_KEY)
        headers = {
            "Content-Type": call["content_type"],
            "Idempotency-Key": idempotency_key,
        }
        if call["batch_no"]:
            headers["Reference"] = (
                f"upload {call['source_id']} batch {call['batch_no']}"
            )
        return self._client.call(call["path"], call["request"], headers)


def send_calls(
    connect: Callable[[], Client],
    pace: RateLimits,
    n_connections: int,
    repeat_doubtful: bool,
    calls: Iterator[dict],
) -> Iterator[dict]:
    """Send calls one wave at a time, concurrently within each wave, and yield the responses.

    A call is skipped unless all its ``awaited`` imports have already settled in this task. A lookup
    is skipped if its creation call is unsettled. All connections stop when the session expires.
    """
    connections = [_Connection(connect(), pace) for _ in range(n_connections)]
    settled_positions, session_expired = set(), False

    def send_call_groups(
        connection: _Connection, call_groups: list[list[dict]]
    ) -> list[dict]:
        nonlocal session_expired
        response_rows = []
        for call_group in call_groups:
            for call in call_group:
                if session_expired or not settled_positions.issuperset(
                    call.get("awaited") or ()
                ):
                    break
                response_row = _build_response_row(
                    call, connection.send(call), repeat_doubtful
                )
                response_rows.append(response_row)
                if response_row["outcome"] == "SESSION_EXPIRED":
                    session_expired = True
                if not response_row["settled"]:
                    break
                settled_positions.add(call["position"])
        return response_rows

    with ThreadPoolExecutor(n_connections) as pool:
        for _, wave_calls in groupby(calls, itemgetter("wave")):
            call_groups = (
                list(call_group)
                for _, call_group in groupby(wave_calls, itemgetter("subject"))
            )
            while not session_expired and (
                chunk := list(islice(call_groups, MAX_CONCURRENT_SUBJECTS))
            ):
                groups_per_connection = [
                    chunk[i::n_connections] for i in range(n_connections)
                ]
                response_rows = chain.from_iterable(
                    pool.map(send_call_groups, connections, groups_per_connection)
                )
                yield from sorted(response_rows, key=itemgetter("answered_after"))


def _build_response_row(call: dict, response: Response, repeat_doubtful: bool) -> dict:
    outcome = classify_response(response)
    skip_retry = (
        not repeat_doubtful
        and call["call_kind"] != "verify"
        and outcome not in UNANSWERED_OUTCOMES
    )
    is_successful_lookup = call["call_kind"] == "verify" and response.status == 200
    matches = response.document().get("study_masters") if is_successful_lookup else None
    return call | {
        "http_status": response.status,
        "body": response.body,
        "outcome": outcome,
        "settled": outcome in TERMINAL_OUTCOMES or skip_retry,
        "found": isinstance(matches, list) and bool(matches),
        "called_at": utc_now(),
        "answered_after": time.monotonic(),
    }
