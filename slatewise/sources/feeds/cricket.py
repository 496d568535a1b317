"""Parsers for the cricket feed: matches, series, players and schemaless documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.text import (
    is_complete,
    starts_with_bracket,
    parse_decimal,
    parse_strict_json,
    tag_json_scalars,
    unshield_json,
)
from slatewise.operators.keyed import last_per_key
from slatewise.sources.feeds.payloads import (
    filter_successful_responses,
    contains_text,
    latest,
    records,
)

DOCUMENT_ENDPOINTS = ("match_info", "match_scoreCard", "players_info")

_SCORE_NUMBER_PATTERN = (
    r'("[rwo]"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'
)


def format_score_line(innings: Column) -> Column:
    """An element of a match's ``score`` as text such as ``143/6 (17.4 ov)``; empty until there are runs."""
    score = parse_strict_json(innings, "r string, w string, o string")
    runs, wickets, overs = (F.coalesce(score[field], F.lit("")) for field in "rwo")
    return (
        F.when(
            ~(starts_with_bracket(innings, "{") & is_complete(innings)),
            F.coalesce(innings, F.lit("")),
        )
        .when((runs == "") | (parse_decimal(runs) == 0), "")
        .otherwise(
            F.concat(runs, F.lit("/"), wickets, F.lit(" ("), overs, F.lit(" ov)"))
        )
    )


def _parse_matches(payloads: DataFrame, endpoint: str) -> DataFrame:
    # Spark's JSON parsers normalize numbers (17.40 becomes 17.4), so quote score values to preserve their formatting.
    quoted_df = payloads.withColumn(
        "body", F.regexp_replace("body", _SCORE_NUMBER_PATTERN, '$1"$2"')
    )
    return records(quoted_df, "cricket", endpoint).select(
        "payload_id",
        "record_no",
        F.lit(endpoint).alias("endpoint"),
        F.col("id").alias("match_id"),
        "name",
        "status",
        "venue",
        "date",
        F.col("dateTimeGMT").alias("date_time_gmt"),
        F.col("matchType").alias("match_type"),
        *[F.get("teams", index).alias(f"team_{index + 1}") for index in (0, 1)],
        *[
            format_score_line(F.get("score", index)).alias(f"score_{index + 1}")
            for index in (0, 1)
        ],
        "series_id",
        F.col("matchStarted").alias("match_started"),
        F.col("matchEnded").alias("match_ended"),
    )


def get_live_matches(payloads: DataFrame) -> DataFrame:
    """Return one row per poll and live match, with both teams and their formatted scores."""
    return _parse_matches(payloads, "currentMatches")


def get_listed_matches(payloads: DataFrame) -> DataFrame:
    """Return one row per poll and match in the fixture list."""
    return _parse_matches(payloads, "matches").drop(
        "date_time_gmt", "score_1", "score_2", "series_id"
    )


def series(payloads: DataFrame) -> DataFrame:
    """Return the latest record for each series, with match counts by format."""
    return latest(records(payloads, "cricket", "series"), ["id"]).select(
        F.col("id").alias("series_id"),
        "name",
        F.col("startDate").alias("start_date"),
        F.col("endDate").alias("end_date"),
        *[
            F.coalesce(col_name, F.lit(0)).alias(col_name)
            for col_name in ("odi", "t20", "test", "squads", "matches")
        ],
    )


def search_players(payloads: DataFrame, search: str) -> DataFrame:
    """Return the players whose latest name contains ``search``, ignoring case."""
    players_df = latest(records(payloads, "cricket", "players"), ["id"])
    return players_df.filter(contains_text(F.col("name"), search)).withColumnRenamed(
        "id", "player_id"
    )


def documents(payloads: DataFrame) -> DataFrame:
    """Return the latest match, scorecard or player document for each requested ID, as a JSON string."""
    body, params = F.col("body"), F.col("params")
    envelope = F.when(is_complete(body), parse_strict_json(body, "status string"))
    requested_id = F.when(
        is_complete(params), parse_strict_json(params, "id string")["id"]
    )
    data = F.explode(
        F.array(parse_strict_json(tag_json_scalars(body), "`:data` string")[":data"])
    ).alias("data")
    documents_df = (
        filter_successful_responses(payloads, "cricket", *DOCUMENT_ENDPOINTS)
        .filter((envelope["status"] == "success") & requested_id.isNotNull())
        .select(
            "endpoint",
            requested_id.alias("document_id"),
            "payload_id",
            "fetched_at",
            data,
        )
        .withColumn(
            "document",
            F.when(F.isnull("data"), "{}").otherwise(unshield_json(F.col("data"))),
        )
        .drop("data")
    )
    document = F.col("document")
    return last_per_key(
        documents_df, ["endpoint", "document_id"], ["fetched_at", "payload_id"]
    ).select(
        "endpoint",
        "document_id",
        "payload_id",
        F.when(
            starts_with_bracket(document, "{"),
            parse_strict_json(document, "name string")["name"],
        ).alias("name"),
        F.coalesce(
            F.array_size(F.array_distinct(F.json_object_keys(document))), F.lit(0)
        ).alias("n_fields"),
        document,
    )
