"""Test that streaming jobs reach the same final state regardless of arrival order and restarts."""

import random
from collections import defaultdict, deque
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from slatewise.operators.rate_limit import RateLimit
from slatewise.plans import load_sql_definitions, streams
from slatewise.sources.tables import RAW_TABLES, read_stream
from slatewise.streaming.alert_router import AlertRouter
from slatewise.streaming.feed_refresh import FeedRefresher
from slatewise.streaming.sinks import AppendTable, UpsertTable, start_foreach_batch
from tests.support import assert_same_rows, run_sql, settings


def brute_force_rate_limit(requests, limit, window_seconds):
    history = defaultdict(deque)
    for time, request_id, client in sorted(
        {(time, request_id, client) for request_id, client, time in requests}
    ):
        accepted = history[client]
        while accepted and time - accepted[0] >= timedelta(seconds=window_seconds):
            accepted.popleft()
        yield request_id, client, time, len(accepted), len(accepted) < limit
        if len(accepted) < limit:
            accepted.append(time)


@pytest.fixture
def in_three_runs(spark, rough_dir, tmp_path):
    """Return a helper that writes a table in three overlapping, out-of-order batches and reruns a job after each."""

    def run(job, table_name, **options):
        rows = pq.read_table(f"{rough_dir}/{table_name}.parquet")
        landing_dir = tmp_path / "data" / f"{table_name}.parquet"
        landing_dir.mkdir(parents=True)
        (landing_dir.parent / "user_profiles.parquet").symlink_to(
            Path(rough_dir, "user_profiles.parquet")
        )
        for part in range(3):
            pq.write_table(
                rows.slice(part * len(rows) // 3, len(rows) // 2),
                landing_dir / f"{part}.parquet",
            )
            result = job(
                spark,
                str(landing_dir.parent),
                output_dir=str(tmp_path / "output"),
                **options,
            )
        return result.toArrow()

    return run


def test_watermark_drops_only_late_rows(in_three_runs, rough_dir):
    delivered = in_three_runs(
        streams.stream_route_alerts, "alert_log", horizon="90 days"
    ).to_pandas()
    alerts = run_sql(
        load_sql_definitions()["stream_route_alerts"], rough_dir
    ).to_pandas()
    recent = alerts[alerts.logged_at > alerts.logged_at.max() - timedelta(days=90)]
    assert delivered.log_id.is_unique and set(recent.log_id) <= set(
        delivered.log_id
    ) < set(alerts.log_id)


def test_long_watermark_delay_does_not_change_results(in_three_runs, rough_dir):
    hourly_drift = in_three_runs(
        streams.stream_hourly_drift, "api_requests", horizon="2 days"
    )
    assert_same_rows(
        hourly_drift, run_sql(load_sql_definitions()["stream_hourly_drift"], rough_dir)
    )


def test_rate_limit_evaluates_late_requests_in_event_time_order(
    in_three_runs, rough_dir
):
    request_log = pq.read_table(f"{rough_dir}/api_requests.parquet").to_pylist()
    requests = [
        (row["request_id"], row["client_host"] or "unknown", row["received_at"])
        for row in request_log
    ]
    expected = list(brute_force_rate_limit(requests, 3, 900))
    assert not all(decision[-1] for decision in expected)
    assert_same_rows(
        in_three_runs(
            streams.stream_rate_limit, "api_requests", limit=3, window_seconds=900
        ),
        expected,
    )


@pytest.mark.parametrize("limit, piece_rows", [(1, 48), (100, 48), (100, 2_500)])
def test_rate_limit_is_exact_for_hot_client_across_chunks(
    spark, table, as_if_large, limit, piece_rows
):
    rng = random.Random(limit)
    start = datetime(2024, 12, 31)
    clients = ["gateway"] * 6 + ["a", "b", None]
    requests = [
        (n, rng.choice(clients), start + timedelta(seconds=rng.randrange(2_400) / 2))
        for n in range(9_000)
    ]
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 77,
            "spark.slatewise.pieceRows": piece_rows,
        },
    ):
        actual = RateLimit(limit).judge(
            table(
                "request_id bigint, client string, received_at timestamp_ntz", requests
            )
        )
        assert_same_rows(actual, brute_force_rate_limit(requests, limit, 60))


def test_independent_bursts_of_hot_client_are_processed_in_parallel(
    spark, table, as_if_large, monkeypatch
):
    rng = random.Random(0)
    start = datetime(2024, 12, 31)
    calls = []
    original_relay = RateLimit._relay
    monkeypatch.setattr(
        RateLimit,
        "_relay",
        lambda self, chunks: calls.append(chunks) or original_relay(self, chunks),
    )
    # Thirty bursts of about four chunks each, separated by gaps just under, equal to and just over one window.
    offsets = [
        150 * n - n % 3 % 2 + offset
        for n in range(30)
        for offset in (0, 90, *rng.choices(range(90), k=190))
    ]
    requests = [
        (n, "gateway", start + timedelta(seconds=offset))
        for n, offset in enumerate(offsets)
    ]
    with settings(spark, {"spark.slatewise.relayPieces": 4}):
        actual = RateLimit(20).judge(
            table(
                "request_id bigint, client string, received_at timestamp_ntz", requests
            )
        )
    assert_same_rows(actual, brute_force_rate_limit(requests, 20, 60))
    assert 1 < len(calls) <= 3


def test_batch_replay_after_crash_is_idempotent(spark, tiny_dir, tmp_path):
    alert_stream = read_stream(spark, tiny_dir, "alert_log").dropDuplicates(["log_id"])
    target = AppendTable(spark, f"{tmp_path}/table", alert_stream.schema)

    def write_then_crash(batch_df, batch_id):
        target.write(batch_df, batch_id)
        raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        start_foreach_batch(
            alert_stream, str(tmp_path), write_then_crash, every=None
        ).awaitTermination()
    start_foreach_batch(
        alert_stream, str(tmp_path), target.write, every=None
    ).awaitTermination()
    assert_same_rows(
        target.read(), spark.read.parquet(f"{tiny_dir}/alert_log.parquet").distinct()
    )


def test_small_upserts_are_compacted_without_rewriting_base_files(
    spark, table, tmp_path
):
    target = UpsertTable(
        spark, str(tmp_path), "key int, value int", ["key"], max_layers=3
    )
    assert target.read().count() == 0
    target.write(table("key int, value int", [(key, -1) for key in range(100)]), 0)
    base_files = set(target.read().inputFiles())
    for batch_id in range(1, 7):
        target.write(
            table("key int, value int", [(0, batch_id), (batch_id, 0)]), batch_id
        )
    assert_same_rows(
        target.read(), [(0, 6), *[(key, 0 if key < 7 else -1) for key in range(1, 100)]]
    )
    files = set(target.read().inputFiles())
    assert base_files < files and len({Path(path).parent for path in files}) <= 3


def test_failing_handler_does_not_block_other_handlers(spark, tiny_dir, tmp_path):
    router = AlertRouter(read_stream(spark, tiny_dir, "alert_log"), str(tmp_path))
    paged_counts = []
    router.add_handler(
        "critical", "broken", lambda alerts, batch_id: alerts.select("no_such_column")
    )
    router.add_handler(
        "critical",
        "pager",
        lambda alerts, batch_id: paged_counts.append(alerts.count()),
    )
    router.start().awaitTermination()
    assert sum(paged_counts) == router.delivered("critical").count() > 0
    assert_same_rows(router.failures().drop("error"), [(0, "critical", "broken")])


@pytest.mark.parametrize("mended", ["before a restart", "while running"])
def test_failing_feed_is_isolated_and_catches_up_after_recovery(
    spark, tiny_dir, tmp_path, mended
):
    payloads = pq.read_table(f"{tiny_dir}/feed_payloads.parquet")
    landing_dir = tmp_path / "feed_payloads.parquet"
    blocking_file = tmp_path / "tables" / "odds"
    midpoint = len(payloads) // 2
    for directory in (landing_dir, blocking_file.parent):
        directory.mkdir()
    blocking_file.write_text("A file in the way of the odds feed's folder.")
    pq.write_table(
        payloads if mended == "before a restart" else payloads[:midpoint],
        landing_dir / "first.parquet",
    )

    refresher = FeedRefresher(
        read_stream(spark, str(tmp_path), "feed_payloads"), str(tmp_path)
    )
    query = refresher.start(every="1 second")
    query.processAllAvailable()
    odds_totals = (
        refresher.status()
        .where("feed = 'odds'")
        .agg(F.sum("accepted"), F.sum("records"))
        .first()
    )
    assert odds_totals == (refresher.unwritten().count(), 0) and odds_totals[0] > 0
    assert refresher.records("race", "laps").count() > 0

    blocking_file.unlink()
    if mended == "while running":
        spark.createDataFrame(
            payloads[midpoint:], schema=RAW_TABLES["feed_payloads"].schema
        ).write.parquet(str(landing_dir), mode="append")
        query.processAllAvailable()
    query.stop()
    if mended == "before a restart":
        refresher.start().awaitTermination()

    status = refresher.status().toArrow()
    assert_same_rows(
        status, run_sql(load_sql_definitions()["stream_refresh_feeds"], tiny_dir)
    )
    assert refresher.unwritten().count() == 0 and refresher.errors().count() == sum(
        status["rejected"].to_pylist()
    )
    for row in status.to_pylist():
        assert refresher.records(row["feed"], row["endpoint"]).count() == row["records"]


def test_hourly_drift_reports_windows_with_empty_baseline(
    spark, table, tiny_dir, tmp_path
):
    (tmp_path / "api_requests.parquet").symlink_to(
        Path(tiny_dir, "api_requests.parquet")
    )
    table(RAW_TABLES["user_profiles"].schema, []).write.parquet(
        f"{tmp_path}/user_profiles.parquet"
    )
    reference_rows = run_sql(
        load_sql_definitions()["stream_hourly_drift"], tiny_dir
    ).to_pylist()
    expected = [
        (row["hour_start"], row["n_values"], 0.0, "No drift", False)
        for row in reference_rows
    ]
    assert_same_rows(streams.stream_hourly_drift(spark, str(tmp_path)), expected)


def test_irregular_payloads_are_counted_by_feed_specific_rules(spark, table, tmp_path):
    # Synthetic responses: single and empty objects, non-object elements, wrong shapes, an unknown endpoint and feed.
    cases = [
        ("basketball", "teams", '{"data": {"id": 1}}'),
        ("basketball", "teams", '{"data": { }}'),
        ("basketball", "teams", '{"data": "[1]"}'),
        ("basketball", "teams", "[]"),
        ("basketball", "../new", '{"data": [1, null, {"a": 2}]}'),
        ("race", "laps", '[{"lap_number": 1, "new": 1.50}, 5, null]'),
        ("race", "laps", '{"detail": "not found"}'),
        ("chess", "games", "[]"),
    ]
    rows = [
        (n, feed, endpoint, "{}", datetime(2024, 1, 1), 200, body)
        for n, (feed, endpoint, body) in enumerate(cases)
    ]
    table(RAW_TABLES["feed_payloads"].schema, rows).write.parquet(
        f"{tmp_path}/feed_payloads.parquet"
    )
    refresher = FeedRefresher(
        read_stream(spark, str(tmp_path), "feed_payloads"), str(tmp_path)
    )
    refresher.start().awaitTermination()
    assert_same_rows(
        refresher.status().toArrow(),
        run_sql(load_sql_definitions()["stream_refresh_feeds"], str(tmp_path)),
    )
    laps = refresher.records("race", "laps").select("lap_number", "record")
    assert_same_rows(
        laps, [(1, '{"lap_number":1,"new":1.50}'), (None, "5"), (None, "null")]
    )
    assert_same_rows(
        refresher.records("basketball", "../new").select("record"),
        [("1",), ("null",), ('{"a":2}',)],
    )
