"""Parse the scoring service's request log into typed DataFrames.

Each parser keeps all requests for its route and adds ``problem``: the validation error, or null if valid. None of
the parsers shuffle, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.text import is_complete, parse_strict_json
from slatewise.models.features import PERFORMANCE_FEATURES, RISK_FEATURES
from slatewise.operators.features.users import derive_financial_features

MARKET_ROUTE = "/market/evaluate"
PERFORMANCE_ROUTE = "/predict/player-performance"
RISK_ROUTE = "/predict/risk-score"
PLAYER_ROUTE_PREFIX = "/analytics/player/"

_PASSTHROUGH_COLUMNS = ("request_id", "route", "received_at")


def _parse_requests(requests: DataFrame, route: str, schema: str) -> DataFrame:
    body = F.col("body")
    parsed = F.struct(
        is_complete(body).alias("is_complete"),
        parse_strict_json(body, schema).alias("sent"),
    )
    # Use a generator so the body is parsed once. With a projection, every downstream filter would re-parse it.
    return requests.filter(F.col("route") == route).select(
        *_PASSTHROUGH_COLUMNS, F.inline(F.array(parsed))
    )


def _parse_features(
    requests: DataFrame, route: str, features: Sequence[str]
) -> DataFrame:
    features_ddl = ", ".join(f"{name} double" for name in features)
    parsed = _parse_requests(
        requests, route, f"user_id bigint, features struct<{features_ddl}>"
    )
    masked_df = parsed.withColumn("sent", F.when(F.col("is_complete"), F.col("sent")))
    return masked_df.select(
        *_PASSTHROUGH_COLUMNS, "is_complete", "sent.user_id", "sent.features.*"
    )


def _validation_error(required_cols: Sequence[str]) -> Column:
    missing = F.concat_ws(
        ", ", *[F.when(F.col(name).isNull(), name) for name in required_cols]
    )
    return F.when(~F.col("is_complete"), "body is not valid JSON").when(
        missing != "", F.concat(F.lit("missing or not a number: "), missing)
    )


def parse_market_requests(requests: DataFrame) -> DataFrame:
    """Parse market evaluation requests into ``odds``, ``estimated_probability`` and ``market_type``."""
    parsed = _parse_requests(
        requests,
        MARKET_ROUTE,
        "odds double, estimated_probability double, market_type string",
    )
    validation_error = (
        _validation_error(["odds", "estimated_probability"])
        .when(F.col("odds") == 0, "odds are zero")
        .when(
            ~F.col("estimated_probability").between(0, 1),
            "estimated_probability is outside 0 to 1",
        )
    )
    return (
        parsed.select(*_PASSTHROUGH_COLUMNS, "is_complete", "sent.*")
        .withColumns(
            {
                "market_type": F.coalesce("market_type", F.lit("moneyline")),
                "problem": validation_error,
            }
        )
        .drop("is_complete")
    )


def performance_requests(
    requests: DataFrame, features: Sequence[str] = PERFORMANCE_FEATURES
) -> DataFrame:
    """Parse ``features`` from fantasy-points prediction requests. Other fields may be missing or malformed."""
    parsed = _parse_features(requests, PERFORMANCE_ROUTE, features)
    return parsed.withColumn("problem", _validation_error(features)).drop(
        "is_complete", "user_id"
    )


def risk_requests(requests: DataFrame) -> DataFrame:
    """Parse ``user_id`` and features from risk scoring requests. Short-form requests replace three features with ``roi``."""
    parsed = derive_financial_features(
        _parse_features(requests, RISK_ROUTE, [*RISK_FEATURES, "roi"])
    )
    return parsed.withColumn("problem", _validation_error(RISK_FEATURES)).drop(
        "is_complete", "roi"
    )


def parse_player_lookups(requests: DataFrame) -> DataFrame:
    """Extract ``player_id`` from each player lookup route; null if the route does not end in a valid ID."""
    player_id_str = F.regexp_extract(
        "route", rf"\A{PLAYER_ROUTE_PREFIX}([0-9]{{1,18}})\z", 1
    )
    lookups_df = requests.filter(F.col("route").startswith(PLAYER_ROUTE_PREFIX))
    return lookups_df.select(
        "request_id", player_id_str.try_cast("bigint").alias("player_id")
    )


def filter_valid_requests(parsed: DataFrame) -> DataFrame:
    """Return the parsed requests that passed validation."""
    return parsed.filter(F.col("problem").isNull()).drop("problem")


def refused(parsed: DataFrame) -> DataFrame:
    """Return the parsed requests that failed validation, with the error in ``problem``."""
    return parsed.filter(F.col("problem").isNotNull()).select(
        *_PASSTHROUGH_COLUMNS, "problem"
    )
