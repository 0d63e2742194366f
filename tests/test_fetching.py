"""Tests for API fetching and crawling. All services, URLs and keys are fake, and nothing uses the network."""

import io
import urllib.error
from datetime import datetime, timedelta, timezone
from unittest.mock import patch

import pytest

from tests.support import (
    at,
    call,
    make_catalog_row,
    count_body,
    make_df,
    get_metrics,
    page,
    make_catalog_page_body,
    collect_sorted_rows,
)
from trophylake.plans.catalog import ingest_catalog
from trophylake.plans.crawling import crawl_catalog
from trophylake.plans.fetching import (
    Pace,
    enrich_with_counts,
    fetch_responses,
    read_landed_calls,
)
from trophylake.sources.services import HttpService
from trophylake.tables import BRONZE_CATALOG, CATALOG_PAGES, PLAYER_RESPONSES


@pytest.fixture
def catalog(spark):
    games = [
        (10, "A"),
        (10, "A"),
        (20, ""),
        (30, "C"),
        (40, "D"),
        (50, None),
        (None, "F"),
    ]
    return make_df(
        spark,
        BRONZE_CATALOG,
        [make_catalog_row(appid, name, at()) for appid, name in games],
    )


@pytest.fixture
def service():
    def fake_service(endpoint: str, appid: int, caller_id: int) -> tuple[int, str]:
        if (endpoint, appid) == ("players", 20):
            raise TimeoutError
        return 200, "{}"

    return fake_service


def test_failed_lookup_does_not_affect_other_games(catalog):
    responses = {
        10: '{"response":{"player_count":"7"}}',
        20: '{"response":{}}',
        30: "<html>",
    }
    assert collect_sorted_rows(
        enrich_with_counts(catalog, lambda appid: responses[appid], workers=1)
    ) == [
        (10, "A", "ok", 7),
        (10, "A", "ok", 7),
        (20, "", "no_count", 0),
        (30, "C", "failed", 0),
        (40, "D", "failed", 0),
    ]


def test_rerun_fetches_only_pending_lookups(warehouse, catalog, service):
    rate_limit = Pace(workers=2, calls_per_wave=5)
    assert fetch_responses(warehouse, catalog, service, [1], rate_limit).count() == 8
    retried_df = fetch_responses(warehouse, catalog, service, [1], rate_limit)
    assert collect_sorted_rows(
        retried_df.select("endpoint", "appid", "http_status", "body")
    ) == [("players", 20, None, None)]
    assert collect_sorted_rows(read_landed_calls(warehouse).select("call_id")) == [
        (call_id,) for call_id in range(1, 10)
    ]


def test_outage_stops_fetch_after_one_batch_and_reports_pending_lookups(
    warehouse, catalog
):
    calls_df = fetch_responses(
        warehouse,
        catalog,
        lambda **_: (429, "slow down"),
        [1],
        Pace(workers=2, calls_per_wave=3),
    )
    assert collect_sorted_rows(calls_df.groupBy("endpoint", "http_status").count()) == [
        ("achievements", 429, 3),
        ("players", 429, 3),
    ]
    assert get_metrics(warehouse, "fetch") == {
        "calls": 6,
        "lookups_owed": 8,
        "credentials_retired": 1,
    }


def test_fails_over_to_other_credentials_when_one_is_throttled(warehouse, catalog):
    def fake_service(endpoint: str, appid: int, caller_id: int) -> tuple[int, str]:
        return (429, "") if caller_id == 1 else (200, "{}")

    calls_df = fetch_responses(
        warehouse, catalog, fake_service, [1, 2, 3], Pace(workers=2, calls_per_wave=1)
    )

    assert (
        calls_df.filter("http_status = 200")
        .select("endpoint", "appid")
        .distinct()
        .count()
        == 8
    )
    assert get_metrics(warehouse, "fetch") == {
        "calls": 10,
        "lookups_owed": 0,
        "credentials_retired": 1,
    }


def test_achievement_lookups_are_prioritized_by_player_counts_from_same_run(
    warehouse, catalog
):
    bodies = {
        appid: count_body(players)
        for appid, players in [(10, 1), (20, 5), (30, 90), (40, 20)]
    }
    rate_limit = Pace(workers=2, daily_limit=6, reserve=0)
    calls_df = fetch_responses(
        warehouse, catalog, lambda appid, **_: (200, bodies[appid]), [1], rate_limit
    )
    assert collect_sorted_rows(
        calls_df.filter("endpoint = 'achievements'").select("call_id", "appid")
    ) == [(5, 30), (6, 40)]
    assert get_metrics(warehouse, "fetch")["lookups_owed"] == 2


def test_no_credential_exceeds_its_rolling_24_hour_quota(
    spark, warehouse, catalog, service
):
    now = datetime.now(timezone.utc)
    prior_calls = [
        call(1, 10, now - timedelta(hours=25), "{}"),
        call(2, 30, now - timedelta(hours=23), count_body(9)),
    ]
    warehouse.append(PLAYER_RESPONSES, make_df(spark, PLAYER_RESPONSES, prior_calls))
    rate_limit = Pace(workers=2, daily_limit=4, reserve=1)

    calls_df = fetch_responses(
        warehouse, catalog, service, [1, 2], rate_limit, answered_since=now
    )

    assert collect_sorted_rows(calls_df.groupBy("caller_id").count()) == [
        (1, 2),
        (2, 3),
    ]
    player_lookups = [("players", appid) for appid in (10, 20, 30, 40)]
    assert collect_sorted_rows(calls_df.select("endpoint", "appid")) == [
        ("achievements", 30),
        *player_lookups,
    ]
    assert fetch_responses(warehouse, catalog, service, [1, 2], rate_limit).isEmpty()


def test_crawl_resumes_and_skips_successfully_fetched_pages(spark, warehouse):
    bodies = [
        make_catalog_page_body({10: "A"}),
        "<html>",
        make_catalog_page_body({12: "C"}),
    ]
    landed_pages = [
        page(1, page_number, body) for page_number, body in enumerate(bodies)
    ] + [page(2, 0, "{}"), page(4, 0, "")]
    warehouse.append(CATALOG_PAGES, make_df(spark, CATALOG_PAGES, landed_pages))
    responses = {
        (1, 1): (200, make_catalog_page_body({11: "B"})),
        (1, 3): (200, "{}"),
        (3, 0): (200, make_catalog_page_body({30: "D"})),
        (3, 1): (429, '{"error":{}}'),
    }

    def fake_service(endpoint: str, crawl_id: int, page: int) -> tuple[int, str]:
        return responses[crawl_id, page]

    crawl_status_df = crawl_catalog(
        warehouse,
        spark.range(1, 5).toDF("crawl_id"),
        fake_service,
        workers=2,
        pause_seconds=0,
    )

    expected = [
        (1, 3, "empty_object"),
        (2, 0, "empty_object"),
        (3, 1, "no_body"),
        (4, 0, "no_body"),
    ]
    assert [row[:3] for row in collect_sorted_rows(crawl_status_df)] == expected
    assert warehouse.read(CATALOG_PAGES).count() == len(landed_pages) + len(responses)
    assert collect_sorted_rows(
        ingest_catalog(spark, warehouse.root, warehouse).select("appid")
    ) == [(10,), (11,), (12,), (30,)]


def test_http_error_is_returned_as_response_and_repr_hides_api_keys():
    service = HttpService(
        {"players": "https://stats.example/count?appid={appid}&key={key}"},
        {7: "made up&key"},
    )
    http_error = urllib.error.HTTPError(
        "", 429, "Too Many Requests", {}, io.BytesIO(b"slow down")
    )
    with patch("urllib.request.urlopen", side_effect=http_error) as urlopen:
        assert service(endpoint="players", appid=10, caller_id=7) == (429, "slow down")
    urlopen.assert_called_once_with(
        "https://stats.example/count?appid=10&key=made%20up%26key", timeout=30.0
    )
    assert "made up" not in repr(service)
