"""Deduplicate uploaded contest sheets and upsert them into the contest table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.operators.keyed import first_per_key, last_per_key


def deduplicate_contests(contests: DataFrame) -> DataFrame:
    """Keep the row with the most entries per contest, breaking ties by the other columns (ascending, nulls last)."""
    tiebreak_columns = contests.drop("contest_id", "current_entries").columns
    sort_keys = [
        -F.col("current_entries").cast("decimal(20,0)"),
        *map(F.col, tiebreak_columns),
    ]
    nulls_last_order = [expr for key in sort_keys for expr in (key.isNull(), key)]
    return first_per_key(contests, ["contest_id"], nulls_last_order)


def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert contests, keeping the latest record for each by ``landed_at`` and ``source_file_id``.

    Both columns are stored in the table, so the upsert is idempotent and files can be applied in any order.
    """
    combined_df = existing_df.unionByName(updates_df, allowMissingColumns=True)
    return last_per_key(combined_df, ["contest_id"], ["landed_at", "source_file_id"])
