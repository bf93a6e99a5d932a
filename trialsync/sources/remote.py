"""The HTTP client with which tasks call the remote systems."""

import json
from collections.abc import Iterator, Mapping
from http.client import HTTPException
from pathlib import Path
from socket import gaierror
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import Request, urlopen

from trialsync.sources.pages import FIRST_PAGE_PATH
from trialsync.sources.responses import EXPIRED_SESSION_ERROR


class Response(NamedTuple):
    """What came back. Both parts are None after a network fault."""

    status: int | None
    body: str | None

    def document(self) -> dict:
        """The body as a JSON object; empty if it is none."""
        return self._object() or {}

    def is_object(self) -> bool:
        """Whether the body is one whole JSON object, and not a web page or cut off."""
        return self._object() is not None

    def _object(self) -> dict | None:
        try:
            document = json.loads(self.body or "")
        except (ValueError, RecursionError):
            return None
        return document if isinstance(document, dict) else None

    def session_expired(self) -> bool:
        """Whether the session was not accepted, which a body may say under any status."""
        if self.status == 401:
            return True
        errors = self.document().get("errors")
        return isinstance(errors, list) and any(
            isinstance(error, dict) and error.get("type") == EXPIRED_SESSION_ERROR
            for error in errors
        )

    def fault(self) -> str | None:
        """Why the response is no good page; None if it is one."""
        if self.status is None:
            return "NETWORK_ERROR"
        document = self._object() if self.status == 200 else None
        if document is not None and "errors" not in document:
            return None
        if self.session_expired():
            return "SESSION_EXPIRED"
        if self.status != 200:
            return "HTTP_ERROR"
        return "BAD_BODY" if document is None else "API_ERROR"

    def next_page(self) -> str | None:
        """The path that a faultless page announces as the next."""
        document = self.document() if self.status == 200 else {}
        details = document.get("responseDetails") if "errors" not in document else None
        path = details.get("next_page") if isinstance(details, dict) else None
        return path if path and isinstance(path, str) else None


class NotSent(Response):
    """A network fault before the request left, so the remote system cannot have acted on it."""


class Client(Protocol):
    """A connection to one remote system."""

    def call(self, path: str, body: str | None, headers: Mapping[str, str]) -> Response:
        """POST the body to the path, or GET the path if there is no body."""


class HttpClient:
    """A client that signs its calls with the session id in a file on the executor.

    The file is meant to be a mounted secret, so the id never enters a plan, a table or a log.
    """

    def __init__(self, base_url: str, session_file: str, timeout_seconds: float = 60):
        self._base = urlsplit(base_url.rstrip("/"))
        self._session_id = Path(session_file).read_text().strip()
        self._timeout_seconds = timeout_seconds
        if not self._session_id:
            raise ValueError(f"no session id in {session_file}")

    def call(self, path: str, body: str | None, headers: Mapping[str, str]) -> Response:
        """Make one call. Neither a path nor a redirect can take the session id to another host."""
        data = None if body is None else body.encode()
        request = Request(
            self._url(path), data, {"Accept": "application/json", **headers}
        )
        request.add_unredirected_header("Authorization", f"Bearer {self._session_id}")
        try:
            try:
                reply = urlopen(request, timeout=self._timeout_seconds)
            except HTTPError as refusal:
                reply = refusal
            with reply:
                return Response(reply.status, reply.read().decode(errors="replace"))
        except (OSError, HTTPException, UnicodeError) as fault:
            cause = getattr(fault, "reason", None)
            unreached = isinstance(cause, ConnectionRefusedError | gaierror)
            return (NotSent if unreached else Response)(None, None)

    def _url(self, path: str) -> str:
        """Paths lie below the base URL, but a link that begins as its path does is the host's."""
        path = path.lstrip("/")
        root = self._base.path.lstrip("/").partition("/")[0]
        prefix = "" if path.startswith(f"{root}/") else self._base.path
        return f"{self._base.scheme}://{self._base.netloc}{prefix}/{path}"


def paginate(
    client: Client, query: str, path: str = FIRST_PAGE_PATH
) -> Iterator[tuple[str, Response]]:
    """The pages of a query from ``path`` on, up to the last, a faulty one, or a link that loops."""
    visited = set()
    while path and path not in visited:
        visited.add(path)
        if path == FIRST_PAGE_PATH:
            form = {"Content-Type": "application/x-www-form-urlencoded"}
            response = client.call(path, urlencode({"q": query}), form)
        else:
            response = client.call(path, None, {})
        yield path, response
        path = response.next_page()
