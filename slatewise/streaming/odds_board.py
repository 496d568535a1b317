"""Maintain the latest price for each event, bookmaker, market and selection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slatewise.functions.odds import implied_probability
from slatewise.operators.keyed import last_per_key
from slatewise.sources.feeds.odds import QUOTE_KEY, QUOTE_ORDER, quotes
from slatewise.streaming.sinks import UpsertTable, start_foreach_batch


class OddsBoard:
    """Upserts quotes by fetch time, so late and duplicate payloads are handled without any streaming state."""

    def __init__(self, payloads: DataFrame, output_dir: str):
        self._quotes = quotes(payloads)
        self._folder = output_dir
        self._table = UpsertTable(
            payloads.sparkSession,
            f"{output_dir}/board",
            self._quotes.schema,
            QUOTE_KEY,
            QUOTE_ORDER,
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        def upsert(batch_df: DataFrame, batch_id: int) -> None:
            self._table.write(last_per_key(batch_df, QUOTE_KEY, QUOTE_ORDER), batch_id)

        return start_foreach_batch(self._quotes, self._folder, upsert, every)

    def prices(self) -> DataFrame:
        """Return the latest prices with their implied probabilities."""
        probability = implied_probability(F.col("price")).alias("implied_probability")
        return self._table.read().select(
            *QUOTE_KEY, "fetched_at", "price", "point", probability
        )
