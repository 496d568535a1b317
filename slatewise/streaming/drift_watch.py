"""Windowed drift monitoring of a stream using the population stability index (PSI) against a fixed baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slatewise.operators.drift import fit_baseline, compute_psi
from slatewise.operators.frames import unpivot_columns
from slatewise.sources.versions import publish, read_published
from slatewise.streaming.sinks import UpsertTable, start_foreach_batch


class DriftMonitor:
    """Monitors ``columns`` of a deduplicated stream in tumbling windows, or sliding windows if ``slide`` is set.

    The baseline is fitted and persisted on the first start. Restarts reuse it, because the counts in the streaming
    state depend on its bins. A late row updates the result of its window.
    """

    def __init__(
        self,
        stream: DataFrame,
        output_dir: str,
        baseline: DataFrame,
        columns: Sequence[str],
        time_col: str,
        window: str = "1 hour",
        slide: str | None = None,
    ):
        spark = stream.sparkSession
        path = f"{output_dir}/baseline"
        fitted_df = read_published(spark, path) or publish(
            fit_baseline(baseline, columns), path
        )
        windows = [F.window(time_col, window, slide or window)]
        psi = compute_psi(
            unpivot_columns(stream, columns, keep=[time_col]),
            fitted_df,
            windows,
            keep_unfitted=True,
        )
        self._results = psi.withColumn("window_start", F.col("window.start")).drop(
            "window"
        )
        self._folder = output_dir
        self._table = UpsertTable(
            spark,
            f"{output_dir}/results",
            self._results.schema,
            ["column_name", "window_start"],
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        return start_foreach_batch(
            self._results, self._folder, self._table.write, every, mode="update"
        )

    def results(self) -> DataFrame:
        """Return the current PSI for each column and window."""
        return self._table.read()
