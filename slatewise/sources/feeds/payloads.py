"""Shared feed helpers for validating API responses and parsing their records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.text import (
    is_complete,
    is_valid_json,
    starts_with_bracket,
    parse_strict_json,
    tag_json_scalars,
    unshield_json,
)
from slatewise.operators.keyed import last_per_key
from slatewise.sources.feeds.schemas import ARRAY_FEEDS, RECORD_SCHEMAS
from slatewise.workspace import reusable

# Sort columns for deduplication. Polls overlap, and later records supersede earlier ones.
ARRIVAL_ORDER = ("fetched_at", "payload_id", "record_no")


def with_reject_reason(payloads: DataFrame, check_form: bool = False) -> DataFrame:
    """Add ``reason`` (null for valid responses), plus ``api_status`` and ``api_info`` for provider API errors.

    With ``check_form``, also reject unknown feeds and JSON whose top-level type (array or object) is wrong for the feed.
    """
    body = F.col("body")
    feed = F.col("feed")
    status = F.col("http_status")
    failure_reason = (
        F.when(status.isNull(), "no_response")
        .when(status != 200, "http_error")
        .when(~is_valid_json(body), "bad_json")
    )
    envelope = F.when(
        feed == "cricket", parse_strict_json(body, "status string, info string")
    )
    # Use a generator so the body is parsed once. With a projection, every downstream filter would re-parse it.
    checked_df = payloads.select(
        "*",
        F.inline(
            F.array(
                F.struct(failure_reason.alias("reason"), envelope.alias("_envelope"))
            )
        ),
    )

    is_api_error = (
        F.col("reason").isNull()
        & (feed == "cricket")
        & ~F.col("_envelope.status").eqNullSafe("success")
    )
    reason = F.when(F.col("reason").isNotNull(), F.col("reason")).when(
        is_api_error, "api_error"
    )
    if check_form:
        has_expected_type = F.when(
            feed.isin(*ARRAY_FEEDS), starts_with_bracket(body, "[")
        ).otherwise(starts_with_bracket(body, "{"))
        reason = reason.when(~feed.isin(*RECORD_SCHEMAS), "unknown_feed").when(
            ~has_expected_type, "wrong_form"
        )
    error_cols = {
        "reason": reason,
        "api_status": F.when(
            is_api_error, F.coalesce("_envelope.status", F.lit("unknown"))
        ),
        "api_info": F.when(is_api_error, F.coalesce("_envelope.info", F.lit(""))),
    }
    return checked_df.withColumns(error_cols).drop("_envelope")


def get_rejected_responses(validated_df: DataFrame) -> DataFrame:
    """Return the rejected responses from the output of ``with_reject_reason``."""
    rejected_df = validated_df.filter(F.col("reason").isNotNull())
    return rejected_df.select(
        "payload_id",
        "feed",
        "endpoint",
        "http_status",
        "reason",
        "api_status",
        "api_info",
    )


def filter_successful_responses(
    payloads: DataFrame, feed: str, *endpoints: str
) -> DataFrame:
    """Return the HTTP 200 responses for the given feed and endpoints. The predicate is pushed down to the scan."""
    return payloads.filter(
        (F.col("feed") == feed)
        & F.col("endpoint").isin(*endpoints)
        & (F.col("http_status") == 200)
    )


def materialize_responses(payloads: DataFrame, *endpoints: str) -> DataFrame:
    """Materialize the HTTP 200 responses for several endpoints, to avoid rescanning the payloads for each one."""
    return reusable(
        payloads.filter(
            F.col("endpoint").isin(*endpoints) & (F.col("http_status") == 200)
        )
    )


def _explode_records(
    payloads: DataFrame, record_array: Column, *keep_cols: str
) -> DataFrame:
    exploded = F.posexplode(record_array).alias("record_no", "record")
    return payloads.select(*keep_cols, "payload_id", "fetched_at", exploded).withColumn(
        "record_no", F.col("record_no") + 1
    )


def _with_record_texts(valid_payloads: DataFrame) -> DataFrame:
    """Add ``record_texts``, an array of JSON records with all fields and number formatting preserved.

    A single non-empty object is treated as one record.
    """
    body = tag_json_scalars(F.col("body"))
    data = F.col("record_texts")
    data_json = F.when(F.col("feed").isin(*ARRAY_FEEDS), body).otherwise(
        parse_strict_json(body, "`:data` string")[":data"]
    )
    is_array = starts_with_bracket(data, "[")
    is_record = starts_with_bracket(data, "{") & ~data.rlike(r"\A\s*\{\s*\}")
    record_array = F.when(is_array, parse_strict_json(data, "array<string>")).when(
        is_record, F.array(data)
    )
    # Use a generator so the body is parsed only once.
    parsed_df = valid_payloads.withColumn("record_texts", F.explode(F.array(data_json)))
    return parsed_df.withColumn(
        "record_texts", F.transform(record_array, unshield_json)
    )


def records(
    payloads: DataFrame, feed: str, endpoint: str, whole: bool = False
) -> DataFrame:
    """Parse an endpoint's valid responses into one typed row per record, with the ``ARRIVAL_ORDER`` columns first.

    With ``whole``, each row also includes the raw JSON ``record``, including fields outside the schema, and a
    non-empty object sent instead of an array is treated as a single record.
    """
    body = F.col("body")
    record_type = f"struct<{RECORD_SCHEMAS[feed][endpoint]}>"
    array_type = f"array<{record_type}>"
    if feed in ARRAY_FEEDS:
        parsed = F.struct(parse_strict_json(body, array_type).alias("data"))
        json_path = "$"
        is_valid = starts_with_bracket(body, "[")
    else:
        parsed = parse_strict_json(body, f"status string, data {array_type}")
        json_path = "$.data"
        is_valid = (
            F.col("parsed.status") == "success" if feed == "cricket" else F.lit(True)
        )
    # The fast parser nulls the whole array if any element is not an object; the variant fallback keeps the rest.
    record_array = F.coalesce(
        "parsed.data", F.try_variant_get(F.try_parse_json(body), json_path, array_type)
    )
    responses_df = filter_successful_responses(payloads, feed, endpoint).withColumn(
        "parsed", F.explode(F.array(parsed))
    )
    if not whole:
        exploded_df = _explode_records(
            responses_df, F.when(is_valid & is_complete(body), record_array)
        )
        return exploded_df.select("payload_id", "fetched_at", "record_no", "record.*")
    single_record = F.array(
        F.try_variant_get(F.try_parse_json(body), json_path, record_type)
    )
    zipped = F.arrays_zip(
        F.coalesce(record_array, single_record).alias("typed"), "record_texts"
    )
    zipped = F.when(
        is_valid & is_complete(body), F.slice(zipped, 1, F.array_size("record_texts"))
    )
    exploded_df = _explode_records(_with_record_texts(responses_df), zipped)
    return exploded_df.selectExpr(
        "payload_id",
        "fetched_at",
        "record_no",
        "record.typed.*",
        "record.record_texts record",
    )


def extract_untyped_records(valid_payloads: DataFrame) -> DataFrame:
    """Return each ``record`` as JSON with its ``feed`` and ``endpoint``, without applying a schema."""
    return _explode_records(
        _with_record_texts(valid_payloads), F.col("record_texts"), "feed", "endpoint"
    )


def latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to the latest full record per key, dropping null keys. Duplicate payloads do not affect the result."""
    return last_per_key(df.dropna(subset=list(keys)), keys, ARRIVAL_ORDER).drop(
        *ARRIVAL_ORDER
    )


def contains_text(text: Column, substring: str) -> Column:
    """Check whether ``text`` contains ``substring``, ignoring case. Accents and whitespace must match."""
    return F.lower(text).contains(F.lower(F.lit(substring)))
