"""Streaming job that allocates or backorders each order as it arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from stocktide.errors import OutOfOrderError
from stocktide.operators.claims import balance_after, apply_claims
from stocktide.operators.ledger import decisions, stock_claims
from stocktide.operators.timeline import Timeline
from stocktide.schema import POSITION_KEY
from stocktide.sources.merge_table import latest_by_key
from stocktide.streaming.job import MicroBatchJob
from stocktide.workspace import materialize


class LiveDecisions(MicroBatchJob):
    """Makes final allocation decisions in ``event_seq`` order. An out-of-order batch fails the job.

    Each position's balance is persisted between batches. Using a table instead of per-key state
    lets multiple tasks process a hot position in parallel.
    """

    feed_columns = ("event_seq",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.balances = self.table("balances", latest_by_key(POSITION_KEY))
        self.decisions = self.log("decisions")
        self.progress = self.log("progress")

    def prepare(self, events: DataFrame) -> DataFrame:
        return stock_claims(events)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        claims = materialize(batch, "claims", self.spark)
        self._advance(claims, batch_id)
        if self.balances.latest_version(before=batch_id) is not None:
            keys = claims.select(*POSITION_KEY).distinct()
            opening_balances = self.balances.read(
                batch_id, narrow=lambda df: df.join(keys, list(POSITION_KEY), "semi")
            )
            # An opening balance is a reset with a null event_seq, so it sorts before the position's events.
            claims = claims.unionByName(
                opening_balances.withColumnRenamed("balance", "reset"),
                allowMissingColumns=True,
            )
        timeline = Timeline.of(
            claims.fillna(0, ["change", "claim"]), POSITION_KEY, ["event_seq"]
        )
        applied = materialize(apply_claims(timeline), "served")
        self.decisions.commit(batch_id, decisions(applied))
        closing_balances = applied.groupBy(*POSITION_KEY).agg(
            max_by(balance_after(), "event_seq").alias("balance")
        )
        self.balances.commit(batch_id, closing_balances)

    def read(self) -> DataFrame:
        return self.decisions.read()

    def _advance(self, claims: DataFrame, batch_id: int) -> None:
        """Validate that the batch is above the ``event_seq`` high-water mark, then store the new maximum."""
        event_seqs = claims.select("event_seq")
        if self.progress.latest_version(before=batch_id) is not None:
            previous_progress = self.progress.read(before=batch_id)
            (max_seq,) = previous_progress.first()
            if not event_seqs.where(col("event_seq") <= lit(max_seq)).isEmpty():
                raise OutOfOrderError(
                    f"Batch {batch_id} steps back behind event_seq {max_seq}, which is decided."
                )
            event_seqs = event_seqs.union(previous_progress)
        self.progress.replace(
            batch_id, event_seqs.agg(F.max("event_seq").alias("event_seq"))
        )
