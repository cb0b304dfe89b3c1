"""Monitor a run log for time windows in which a stage has a high failure rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from cupel.functions import utc_month_no
from cupel.operators.merge import AdditiveMerge
from cupel.storage.lakehouse import Lakehouse
from cupel.storage.run_log import FAILED
from cupel.storage.scratch import materialize
from cupel.streaming.inbox import FileStreamSource, first_arrivals


class FailureMonitor:
    """Counts attempts and failures per stage and sliding window of ``finished_at``.

    Attempts can arrive days late or duplicated, so windows are never closed by a watermark. Each distinct
    attempt is added to the stored counts whenever it arrives.
    """

    def __init__(
        self,
        lake: Lakehouse,
        name: str = "stage_failures",
        window_duration: str = "1 hour",
        slide: str = "15 minutes",
    ) -> None:
        self._lake = lake
        self._name = name
        self._length = window_duration
        self._slide = slide
        self.counts = lake.table("metadata", name)

    def start(self, source: FileStreamSource) -> StreamingQuery:
        return source.start(self._lake, self._name, self._add, prepare=first_arrivals)

    def alerts(self, min_failures: int = 3, min_rate: float = 0.5) -> DataFrame:
        """Return the windows and stages that meet both the failure count and failure rate thresholds."""
        return (
            self.counts.read()
            .withColumn("failure_rate", col("failures") / col("attempts"))
            .filter(
                (col("failures") >= min_failures) & (col("failure_rate") >= min_rate)
            )
        )

    def _add(self, attempts_df: DataFrame, label: str) -> None:
        counts_df = (
            attempts_df.groupBy(
                window("finished_at", self._length, self._slide), "stage"
            )
            .agg(
                count("*").alias("attempts"),
                count_if(col("status") == FAILED).alias("failures"),
            )
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "stage",
                "attempts",
                "failures",
            )
        )
        strategy = AdditiveMerge(["window_start", "window_end", "stage"])
        self.counts.merge(
            materialize(counts_df),
            strategy,
            label,
            partition=utc_month_no("window_start"),
        )
