"""Tests for HTTP fetching, file I/O, warehouse tables and persisted state."""

import io
from datetime import date
from itertools import product
from types import SimpleNamespace
from urllib import error, request

import pytest
from pyspark.errors import AnalysisException

from epitally.operators.feed import extract_feed_entries
from epitally.plans.exchange.catalog import adhoc_sql_table_counts
from epitally.plans.exchange.pages import (
    LANDING_QUARANTINE,
    FetchCounts,
    PageStore,
    flatten_landed_files,
    build_page_requests,
)
from epitally.plans.quality.feed_checks import (
    REJECTED_RESPONSES,
    validate_feed_responses,
)
from epitally.session import get_shared_root
from epitally.sources.delimited import read_headerless_csv, write_headerless_csv
from epitally.sources.fetch import HttpSource, Response
from epitally.sources.folders import Folder
from epitally.sources.journal import Journal
from epitally.sources.landing import land_responses, read_documents, read_landed
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse
from tests.support import (
    make_feed_body,
    make_df,
    make_response,
    collect_sorted,
    write_inputs,
)

RUN_DATE = date(2021, 1, 1)
BODY = make_feed_body({("Italy", "All"): {"2020-03-01": 5, "soon": 6}})
# Synthetic strings that are prone to encoding and escaping errors.
EDGE_CASE_STRINGS = [
    None,
    "",
    " a ",
    "A",
    'say "x"',
    ",",
    "a\r\nb",
    "\\",
    "\\N",
    "#",
    "null",
    "Край 区" * 60,
]


def test_http_source_retries_and_encodes_url(monkeypatch):
    ok_response = io.BytesIO("é".encode())
    ok_response.status = 200
    outcomes = [TimeoutError(), error.HTTPError("", 503, "", None, None), ok_response]
    urls = []

    def fake_urlopen(url, timeout):
        urls.append(url)
        if isinstance(outcome := outcomes.pop(0), Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    source = HttpSource(
        "https://feed.invalid/?c={continent}", max_attempts=3, backoff_seconds=0
    )
    assert list(source({"continent": "A&B"})) == [(None, None), (503, None), (200, "é")]
    assert set(urls) == {"https://feed.invalid/?c=A%26B"}


def test_second_fetch_retries_only_failed_pages(spark, tmp_path):
    def flaky_source(page):
        yield Response(None, None)
        yield Response(200 if page["metric"] == "confirmed" else 500, "first")
        yield Response(429, "too many")

    store = PageStore(Warehouse(spark, str(tmp_path)))
    requests_df = build_page_requests(spark, RUN_DATE, ["Europe"])
    assert store.fetch(requests_df, flaky_source) == FetchCounts(fetched=1, failed=1)
    assert collect_sorted(
        store.outcomes(), "metric", "attempts", "http_code", "body_bytes"
    ) == [
        ("confirmed", 2, 200, 5),
        ("deaths", 3, 429, None),
    ]
    assert store.fetch(requests_df, lambda _: [Response(200, "second")]) == FetchCounts(
        1, 0
    )
    assert store.fetch(requests_df, flaky_source) == FetchCounts(0, 0)
    assert collect_sorted(store.outcomes(), "fetched", "body_bytes") == [
        (True, 5),
        (True, 6),
    ]


def test_landed_responses_round_trip_unchanged(spark, tmp_path):
    responses = [make_response(RUN_DATE, "deaths", body) for body in EDGE_CASE_STRINGS]
    land_responses(
        make_df(spark, responses, "feed_responses"), str(tmp_path / "landed")
    )
    assert collect_sorted(read_landed(spark, str(tmp_path / "landed"))) == responses


def test_raw_json_documents_can_be_flattened(spark, tmp_path):
    (tmp_path / "page.json").write_text(BODY.replace(",", ",\n"))
    entries_df = extract_feed_entries(
        read_documents(spark, str(tmp_path), "Europe", "deaths")
    )
    assert collect_sorted(entries_df, "metric", "country", "total") == [
        ("deaths", "Italy", 5)
    ]


def test_malformed_documents_are_quarantined(spark, tmp_path):
    responses = [make_response(RUN_DATE, "deaths", body) for body in (BODY, BODY[:-3])]
    data_dir = write_inputs(tmp_path / "in", feed_responses=responses)
    warehouse = Warehouse(spark, str(tmp_path / "work"))
    assert flatten_landed_files(spark, data_dir, warehouse.folder).count() == 1
    rejected_df = warehouse.snapshot(LANDING_QUARANTINE).read()
    assert collect_sorted(rejected_df, "reason") == [("bad_date",), ("not_json",)]
    validate_feed_responses(spark, data_dir, warehouse.folder)
    assert collect_sorted(warehouse.snapshot(REJECTED_RESPONSES).read()) == [
        (*responses[1], "not_json")
    ]


def test_adhoc_sql_binds_table_name_in_custom_statement(spark, awkward_dir):
    statement = "SELECT count(*) > 0 AS filled FROM IDENTIFIER(:table)"
    result_df = adhoc_sql_table_counts(spark, awkward_dir, statement, ("areas",))
    assert collect_sorted(result_df) == [("areas", True)]


def test_table_appends_by_column_name_and_drop_deletes_data(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"))
    table = warehouse.table(TableSpec("pairs", "a string, b string"))
    assert table.append(make_df(spark, [("b", "a")], "b string, a string")) == {
        "rows": 1
    }
    assert collect_sorted(table.read()) == [("a", "b")]
    with pytest.raises(AnalysisException):
        table.append(make_df(spark, [("a", "c")], "a string, c string"))
    table.drop()
    assert warehouse.table_names() == [] and not list(tmp_path.rglob("*.parquet"))


def test_table_clear_preserves_files_from_earlier_runs(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    spec = TableSpec("numbers", "id bigint")
    warehouse.table(spec).append(spark.range(3))
    existing_files = set(tmp_path.rglob("*.parquet"))
    warehouse.table(spec).clear()
    assert warehouse.table(spec).read().isEmpty()
    assert existing_files and set(tmp_path.rglob("*.parquet")) == existing_files


def test_snapshot_table_expires_only_versions_it_wrote(spark, tmp_path):
    def list_versions():
        return set(tmp_path.glob("numbers/versions/*"))

    warehouse = Warehouse(spark, str(tmp_path))
    spec = TableSpec("numbers", "id bigint")
    warehouse.save(spec, spark.range(1))
    existing_versions = list_versions()
    table = warehouse.snapshot(spec)
    for marker in range(3):
        table.replace(table.read().union(table.read()), marker)
    assert (table.read().count(), table.marker()) == (8, 2)
    assert existing_versions < list_versions() and len(list_versions()) == 3


def test_successive_merges_keep_latest_rows_per_month_partition(spark, tmp_path):
    spec = TableSpec("figures", "k string, v int").by_month()
    table = Warehouse(spark, str(tmp_path)).snapshot(spec)
    table.replace(
        make_df(spark, [("a", 0, "2021-01"), ("b", 0, "2021-02")], spec.columns)
    )
    for update in [("b", 1, "2021-02"), ("c", 2, "2021-03"), ("d", 3, "2021-03")]:
        table.merge(make_df(spark, [update], spec.columns), ["k"])
    assert collect_sorted(table.read(), "k", "v") == [
        ("a", 0),
        ("b", 1),
        ("c", 2),
        ("d", 3),
    ]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_csv_round_trip_preserves_bom_as_first_value(spark, tmp_path):
    rows = [("\ufeff", None)]
    schema = "name string, other string"
    write_headerless_csv(make_df(spark, rows, schema), str(tmp_path / "batch"))
    assert (
        collect_sorted(read_headerless_csv(spark, str(tmp_path / "batch"), schema))
        == rows
    )


def test_mirrors_are_tried_in_order_until_one_succeeds(spark, tmp_path):
    def mirror_source(page):
        yield Response(
            [503, 429, 200, 200][page["preference"]], "x" * page["preference"]
        )

    store = PageStore(Warehouse(spark, str(tmp_path)))
    requests_df = build_page_requests(spark, RUN_DATE, ["Europe"])
    store.fetch(
        requests_df.selectExpr("*", "explode(array(3, 0, 2, 1)) AS preference"),
        mirror_source,
    )
    assert (
        collect_sorted(store.outcomes(), "attempts", "http_code", "body_bytes")
        == [(3, 200, 2)] * 2
    )


def test_journal_sees_other_writers_without_relisting_directory(
    spark, tmp_path, monkeypatch
):
    journal = Journal(spark, str(tmp_path))
    other_journal = Journal(spark, str(tmp_path))
    journal.append({"n": 1})
    assert other_journal.last() == {"n": 1}
    monkeypatch.delattr(Folder, "last_numbered")
    other_journal.append({"n": 2})
    other_journal.append({"n": 3})
    assert journal.last() == {"n": 3}
