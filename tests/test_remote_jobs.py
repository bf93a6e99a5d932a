"""Tests for API landing jobs using fake clients. Hosts and session IDs are dummy values."""

import io
import json
from itertools import pairwise
from types import SimpleNamespace
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from tests.awkward import SESSION_EXPIRED_BODY
from tests.support import collect_sorted_tuples
from trialsync.operators.paged_sync import advance_watermarks
from trialsync.plans.pages import landing
from trialsync.plans.pages.landing import land_extracts, get_latest_attempts
from trialsync.plans.pages.triage import extract_completeness
from trialsync.sources import remote
from trialsync.sources.remote import HttpClient, Response
from trialsync.sources.tables import read_table
from trialsync.storage.versioned import AppendLog


def make_fake_client(handler):
    """Return a factory for fake clients that respond using ``handler(path, body)``."""

    def call(path, body, _headers):
        status, payload = handler(path, body)
        return Response(
            status, payload if isinstance(payload, str) else json.dumps(payload)
        )

    return lambda *_: SimpleNamespace(call=call)


def test_http_client_authenticates_requests_and_reports_errors(tmp_path, monkeypatch):
    # The session ID is a dummy value.
    (tmp_path / "session").write_text("not-a-real-session\n")
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if request.selector.endswith("down"):
            raise URLError("unreachable")
        if request.data is None:
            raise HTTPError(
                request.full_url, 401, "", {}, io.BytesIO(SESSION_EXPIRED_BODY.encode())
            )
        return addinfourl(io.BytesIO(request.data), {}, request.full_url, 200)

    monkeypatch.setattr(remote, "urlopen", fake_urlopen)
    client = HttpClient("https://cdms.example/api/", str(tmp_path / "session"))
    assert client.call("/echo", "é", {}) == (200, "é")
    assert client.call("//elsewhere.example/page", None, {}).session_expired()
    assert client.call("/down", None, {}) == (None, None)
    assert {request.host for request in requests} == {"cdms.example"}
    assert requests[0].unredirected_hdrs == {
        "Authorization": "Bearer not-a-real-session"
    }


@pytest.mark.parametrize(
    ("base", "path", "expected"),
    [
        ("/api/v1", "/query", "/api/v1/query"),
        ("/api/v1/", "/api/v1/query/7?offset=2", "/api/v1/query/7?offset=2"),
        ("/api/v1", "/apiary/7", "/api/v1/apiary/7"),
        ("", "/query/7", "/query/7"),
    ],
)
def test_http_client_resolves_host_relative_links(
    tmp_path, monkeypatch, base, path, expected
):
    def echo_url(request, timeout):
        return addinfourl(
            io.BytesIO(request.full_url.encode()), {}, request.full_url, 200
        )

    # The session ID is a dummy value.
    (tmp_path / "session").write_text("not-a-real-session")
    monkeypatch.setattr(remote, "urlopen", echo_url)
    client = HttpClient(f"https://ctms.example{base}", str(tmp_path / "session"))
    assert client.call(path, None, {}).body == f"https://ctms.example{expected}"


def test_landing_resumes_after_interruption_and_session_expiry(spark, output):
    links = dict(pairwise(["/query", "/2", "/3", "/4", "/5", None]))

    def success_handler(path, _body):
        return 200, {"data": [{}], "responseDetails": {"next_page": links[path]}}

    def session_expiry_handler(path, body):
        return (
            (401, SESSION_EXPIRED_BODY) if path == "/4" else success_handler(path, body)
        )

    requests_df = spark.createDataFrame(
        [(1, "f", 1, "q")], ["connector_id", "feed", "extract_id", "query"]
    )

    def run_landing(handler, **options):
        landed_df = land_extracts(
            requests_df,
            AppendLog(spark, output),
            make_fake_client(handler),
            pages_per_wave=2,
            **options,
        )
        return collect_sorted_tuples(
            get_latest_attempts(landed_df), "page_path", "page_status", "attempts"
        )

    assert run_landing(success_handler, max_waves=1) == [
        ("/2", "OK", 1),
        ("/query", "OK", 1),
    ]
    assert run_landing(session_expiry_handler)[1:3] == [
        ("/3", "OK", 1),
        ("/4", "SESSION_EXPIRED", 1),
    ]
    expected = [(path, "OK", 2 if path == "/4" else 1) for path in sorted(links)]
    assert run_landing(success_handler) == expected
    assert run_landing(success_handler) == expected


@pytest.mark.parametrize("pages_per_wave", [2, 10])
def test_landing_terminates_on_pagination_cycle(spark, output, pages_per_wave):
    links = {"/query": "/2", "/2": "/3", "/3": "/2"}
    client_factory = make_fake_client(
        lambda path, _: (200, {"responseDetails": {"next_page": links[path]}})
    )
    requests_df = spark.createDataFrame(
        [(1, "f", 1, "q")], ["connector_id", "feed", "extract_id", "query"]
    )
    landed_df = land_extracts(
        requests_df,
        AppendLog(spark, output),
        client_factory,
        pages_per_wave=pages_per_wave,
    )
    assert collect_sorted_tuples(landed_df, "page_path") == sorted(zip(links))


def test_landed_feeds_start_from_watermark_and_are_readable_as_source(
    spark, source, output, monkeypatch
):
    request = {"feed": "study_changes", "extract_id": 1, "query": "after {watermark}"}
    source.add(
        "feed_requests",
        [{"connector_id": connector_id, **request} for connector_id in (1, 2)],
    )
    watermarks_df = spark.createDataFrame(
        [(1, "study_changes", "2025")], ["connector_id", "feed", "mark"]
    )
    advance_watermarks(watermarks_df, "mark", f"{output}/marks")
    monkeypatch.setattr(
        landing, "HttpClient", make_fake_client(lambda _, body: (200, {"asked": body}))
    )
    landing.api_feed_landing(spark, source.path, output, watermarks=f"{output}/marks")
    pages = read_table(spark, output, "api_pages").orderBy("connector_id").collect()
    actual = [json.loads(page.body)["asked"][:12] for page in pages]
    assert actual == ["q=after+2025", "q=after+2000"]
    assert collect_sorted_tuples(extract_completeness(spark, output), "complete") == [
        (True,),
        (True,),
    ]
