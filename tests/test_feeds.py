"""Tests for feed parsing. All API responses here, including the malformed ones, are synthetic."""

import json
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import datetime

import pandas as pd
import pytest

from slatewise.plans import feeds
from slatewise.plans import race as race_jobs
from slatewise.sources.feeds import basketball, cricket, odds, race
from slatewise.sources.feeds.archive import RecordArchive, profile_record_fields
from slatewise.sources.feeds.payloads import get_rejected_responses, with_reject_reason
from slatewise.sources.tables import RAW_TABLES
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture
def payloads(table):
    def make_payloads(feed, endpoint, *bodies, params="{}"):
        serialized_bodies = [
            body if isinstance(body, str) else json.dumps(body) for body in bodies
        ]
        rows = [
            (
                n,
                feed,
                endpoint,
                params.replace("#", str(n)),
                datetime(2024, 1, 1),
                200,
                text,
            )
            for n, text in enumerate(serialized_bodies)
        ]
        return table(RAW_TABLES["feed_payloads"].schema, rows)

    return make_payloads


def make_lap_record(lap_number, duration, **overrides):
    return {
        "session_key": 2**40,
        "driver_number": 7,
        "lap_number": lap_number,
        "lap_duration": duration,
    } | overrides


def test_malformed_field_or_element_does_not_affect_valid_data(payloads):
    raw_df = payloads(
        "race",
        "laps",
        [
            make_lap_record(1, 90.5),
            make_lap_record(2, "91.25"),
            make_lap_record(3, "DNF", duration_sector_1=30.0),
            make_lap_record(4, 92, duration_sector_1="?"),
        ],
        [
            make_lap_record(1, None),
            17,
            None,
            make_lap_record(None, 1),
            make_lap_record(5, 80),
            make_lap_record(5, 81),
        ],
        json.dumps([make_lap_record(6, 90)]) + " trailing",
        json.dumps([make_lap_record(7, 90), make_lap_record(8, 90)])[:-9],
        make_lap_record(9, 90),
    )
    laps_df = race.get_latest_records(raw_df, "laps").select(
        "lap_number", "lap_duration", "duration_sector_1"
    )
    assert_same_rows(
        laps_df,
        [
            (1, None, None),
            (2, 91.25, None),
            (3, None, 30.0),
            (4, 92.0, None),
            (5, 81.0, None),
        ],
    )
    assert (
        race.get_latest_records(
            raw_df, "laps", session_key=2**40, lap_number=[2, 3]
        ).count()
        == 2
    )


def test_calendar_falls_back_at_most_one_season(payloads):
    raw_df = payloads(
        "race",
        "meetings",
        [{"meeting_key": 1, "year": 2023}, {"meeting_key": 2, "year": 2024}],
    )
    meeting_keys = [
        [row.meeting_key for row in race.get_calendar(raw_df, year).collect()]
        for year in (2024, 2025, 2026)
    ]
    assert meeting_keys == [[2], [2], []]


def test_gap_to_leader_preserves_json_type(payloads):
    raw_df = payloads(
        "race",
        "intervals",
        [{"gap_to_leader": gap} for gap in (1.5, "1.5", "+1 LAP", None)],
    )
    gaps_df = race.get_telemetry(raw_df).select(
        "record_no", "gap_to_leader", "gap_text"
    )
    assert_same_rows(
        gaps_df,
        [(1, 1.5, None), (2, None, "1.5"), (3, None, "+1 LAP"), (4, None, None)],
    )


def test_formats_cricket_scores(payloads):
    innings = [
        {"r": 143, "w": 6, "o": 17.4},
        {"r": 97, "o": 20},
        {"r": 0, "w": 1},
        {"w": 1},
        "rain",
        None,
    ]
    raw_df = payloads(
        "cricket",
        "currentMatches",
        {"status": "success", "data": [{"score": [score]} for score in innings]},
    )
    score_lines = [
        row.score_1
        for row in cricket.get_live_matches(raw_df).orderBy("record_no").collect()
    ]
    assert score_lines == ["143/6 (17.4 ov)", "97/ (20 ov)", "", "", "rain", ""]


def test_documents_preserve_full_json_value(payloads):
    documents = [
        {"name": "Zoë", "deep": [{"n": 2**62, "x": 0.1, "gone": None}]},
        [1, {"name": "no"}],
        "text",
        None,
    ]
    bodies = [{"status": "success", "data": document} for document in documents] + [
        {"status": "failure", "data": {}}
    ]
    rows = sorted(
        cricket.documents(
            payloads("cricket", "match_info", *bodies, params='{"id": "#"}')
        ).collect()
    )
    assert [json.loads(row.document) for row in rows] == [*documents[:3], {}]
    assert [(row.name, row.n_fields) for row in rows] == [
        ("Zoë", 2),
        (None, 0),
        (None, 0),
        (None, 0),
    ]
    same_id_df = cricket.documents(
        payloads("cricket", "match_info", *bodies, params='{"id": "a"}')
    )
    assert [row.payload_id for row in same_id_df.collect()] == [3]


def test_sample_documents_match_source_payloads(spark, data_dir):
    bodies = dict(
        spark.read.parquet(f"{data_dir}/feed_payloads.parquet")
        .select("payload_id", "body")
        .collect()
    )
    documents = feeds.feed_cricket_documents(spark, data_dir).collect()
    assert documents and all(
        json.loads(d.document) == json.loads(bodies[d.payload_id])["data"]
        for d in documents
    )


def test_rejected_responses_include_provider_message(payloads):
    raw_df = payloads(
        "cricket",
        "series",
        {"status": "success"},
        {"status": "failure", "info": "quota"},
        [],
        "{",
    )
    rejected_df = get_rejected_responses(with_reject_reason(raw_df)).drop(
        "feed", "endpoint", "http_status"
    )
    expected = [
        (1, "api_error", "failure", "quota"),
        (2, "api_error", "unknown", ""),
        (3, "bad_json", None, None),
    ]
    assert_same_rows(rejected_df, expected)


def test_games_are_filtered_after_deduplication(payloads):
    game = {"id": 1, "season": 2024, "home_team": {"id": 5}, "visitor_team": {"id": 6}}
    raw_df = payloads(
        "basketball",
        "games",
        *[{"data": [game | {"date": date}]} for date in ("planned", "moved")],
    )
    assert (
        basketball.games(raw_df, dates=["planned"]).count()
        == basketball.games(raw_df, team_ids=[7]).count()
        == 0
    )
    assert (
        basketball.games(raw_df, dates=["moved"], seasons=[2024], team_ids=[6]).count()
        == 1
    )


def test_odds_are_filtered_by_sport_alias_and_market(payloads):
    bookmakers = [
        {
            "title": "A",
            "markets": [
                {"key": key, "outcomes": [{"price": 100}] * 2}
                for key in ("h2h", "totals")
            ],
        }
    ]
    events = [
        {"sport_key": sport, "bookmakers": bookmakers}
        for sport in ("basketball_nba", "curling")
    ]
    raw_df = payloads("odds", "odds", [*events, {"bookmakers": []}])
    filters = [(), ("nba",), ("curling", "h2h")]
    assert [odds.outcomes(raw_df, *filter_args).count() for filter_args in filters] == [
        8,
        4,
        2,
    ]


def test_scores_use_last_entry_and_match_home_team_first(payloads):
    score_entries = [
        {"name": "A", "score": "1"},
        {"name": None, "score": "9"},
        {"name": "A", "score": "2"},
    ]
    events = [
        {"home_team": home, "away_team": "A", "scores": score_entries}
        for home in ("A", None)
    ]
    scores_df = odds.scores(payloads("odds", "scores", events)).select(
        "home_score", "away_score"
    )
    assert_same_rows(scores_df, [("2", None), (None, "2")])


def test_feed_filter_is_pushed_down_and_json_is_parsed_once(spark, tiny_dir):
    plan = get_executed_plan(feeds.feed_basketball_games(spark, tiny_dir))
    assert "EqualTo(feed,basketball)" in plan
    assert plan.count("from_json(") == 1


def test_score_number_formatting_is_preserved_despite_malformed_elements(payloads):
    match = '{"score": [{"r": 143, "w": 6, "o": 17.40}, {"o" : 20.0 , "r": 1e2}], "name": "\\"o\\": 1.50,"}'
    bodies = [
        f'{{"status": "success", "data": [{match}{extra_element}]}}'
        for extra_element in ("", ", 5")
    ]
    matches_df = cricket.get_live_matches(
        payloads("cricket", "currentMatches", *bodies)
    ).where("record_no = 1")
    expected = ('"o": 1.50,', "143/6 (17.40 ov)", "1e2/ (20.0 ov)")
    assert_same_rows(matches_df.select("name", "score_1", "score_2"), [expected] * 2)


def test_document_with_duplicate_key_is_preserved(payloads):
    raw_df = payloads(
        "cricket",
        "match_info",
        '{"data": {"a":1,"a":2}, "status": "success"}',
        params='{"id": "x"}',
    )
    assert_same_rows(
        cricket.documents(raw_df).select("document", "n_fields"), [('{"a":1,"a":2}', 1)]
    )


def test_archive_preserves_all_fields_and_deduplicates_records(
    spark, payloads, tmp_path
):
    edge_case_record = (
        '{"session_key":9,"a":"7","a":1e400,"A":[":",{"b\\"":"1:"}],"":"","on":true}'
    )
    raw_df = payloads(
        "race",
        "novel",
        f'[{edge_case_record}, "{{}}", 3, null, {{}}]',
        [{"session_key": 4, "a": None}],
        "[{",
    )
    archive = RecordArchive(spark, str(tmp_path))
    fetched_at = datetime(2024, 1, 1)
    for batch_df in (raw_df.where("payload_id = 1"), raw_df.union(raw_df)):
        archive.add(batch_df)
    assert_same_rows(
        archive.records("race", "novel", "latest").select("record_no", "record"),
        [(1, edge_case_record)],
    )
    expected_counts = [
        ("session_key", 1, 0, 2, 0, 0, 0),
        ("a", 1, 1, 1, 0, 0, 0),
        ("A", 2, 0, 0, 0, 0, 1),
        ("", 2, 0, 0, 1, 0, 0),
        ("on", 2, 0, 0, 0, 1, 0),
    ]
    expected_profile = [
        ("race", "novel", field, 3, *counts, fetched_at, fetched_at)
        for field, *counts in expected_counts
    ]
    assert_same_rows(profile_record_fields(archive.records()), expected_profile)


def test_sample_field_profile_matches_python_reference(spark, rough_dir):
    type_codes = {type(None): 0, int: 1, float: 1, str: 2, bool: 3, list: 4, dict: 4}
    n_records = Counter()
    occurrences = defaultdict(list)
    for row in (
        pd.read_parquet(f"{rough_dir}/feed_payloads.parquet")
        .drop_duplicates()
        .itertuples()
    ):
        if row.http_status == 200 and (
            row.feed == "race" or row.endpoint in ("teams", "season_averages", "sports")
        ):
            with suppress(TypeError, ValueError, KeyError):
                records = (
                    json.loads(row.body)["data"]
                    if row.feed == "basketball"
                    else json.loads(row.body)
                )
                for record in (
                    record for record in records if isinstance(record, dict)
                ):
                    n_records[row.feed, row.endpoint] += 1
                    for field, value in record.items():
                        occurrences[row.feed, row.endpoint, field].append(
                            (row.fetched_at, type_codes[type(value)])
                        )
    expected = []
    for key, values in occurrences.items():
        (timestamps, codes), total = zip(*values), n_records[key[:2]]
        expected.append(
            (
                *key,
                total,
                total - len(codes),
                *map(codes.count, range(5)),
                min(timestamps),
                max(timestamps),
            )
        )
    assert_same_rows(feeds.feed_whole_records(spark, rough_dir), expected)


def test_race_jobs_accept_session_key_or_latest(spark, payloads, tmp_path):
    records_by_endpoint = {
        "sessions": [{"session_key": 1, "year": 2024}, {"year": 2025}],
        "drivers": [{"session_key": key, "driver_number": 7} for key in (1, 2, 2)],
        "laps": [
            make_lap_record(1, 90, session_key=1),
            make_lap_record(1, 91, session_key=2),
            make_lap_record(2, 92, session_key=2),
        ],
        "weather": [
            {"session_key": 1, "date": "a"},
            {"session_key": 2, "date": "a"},
            {"session_key": 2},
        ],
    }
    for endpoint, records in records_by_endpoint.items():
        payloads("race", endpoint, records).write.parquet(
            f"{tmp_path}/feed_payloads.parquet", mode="append"
        )
    expected_counts = {
        race_jobs.feed_race_drivers: 1,
        race_jobs.feed_race_laps: 2,
        race_jobs.feed_race_telemetry: 2,
    }
    for job, n_rows in expected_counts.items():
        assert_same_rows(
            job(spark, str(tmp_path), session_key="latest").select("session_key"),
            [(2,)] * n_rows,
        )
    for session_key, expected in (
        (1, (1, None, None, None, 2024, 1, 1)),
        ("latest", (2, None, None, None, None, 1, 2)),
    ):
        bundle_df = race_jobs.race_session_bundle(
            spark, str(tmp_path), session_key=session_key
        )
        assert_same_rows(bundle_df, [(*expected, 0, 0, 1)])


def test_box_scores_are_deduplicated_scored_and_filtered(spark, payloads, tmp_path):
    stats = {"pts": 10, "ast": 2, "reb": 1, "stl": 1, "blk": 0, "turnover": 2}
    record = stats | {
        "player": {"id": 1, "last_name": "Ito"},
        "game": {"id": 5, "season": 2024},
    }
    records = [
        record | {"pts": 99},
        record,
        stats | {"player": {"id": 2}, "game": 5, "blk": None},
        stats | {"game": 5},
    ]
    payloads("basketball", "stats", {"data": records}).write.parquet(
        f"{tmp_path}/feed_payloads.parquet"
    )
    named_row = (1, 5, " Ito", 15.2)
    unnamed_row = (2, 5, " ", None)
    cases = [
        ({"game_ids": [5]}, [named_row, unnamed_row]),
        ({"player_ids": [2]}, [unnamed_row]),
        ({"seasons": [2024]}, [named_row]),
    ]
    for filters, expected in cases:
        box_scores_df = feeds.feed_box_scores(spark, str(tmp_path), **filters)
        assert_same_rows(
            box_scores_df.select(
                "player_id", "game_id", "player_name", "fantasy_points"
            ),
            expected,
        )
