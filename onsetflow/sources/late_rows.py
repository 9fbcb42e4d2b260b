"""Batches of late-arriving rows for jobs that update stored results incrementally."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, input_file_name, lit

from onsetflow.functions.times import HOUR, arrived_late
from onsetflow.operators.joins import collect_small
from onsetflow.sources.files import Location, content_digest, compute_fingerprint
from onsetflow.sources.inputs import read_input_from_path
from onsetflow.sources.scratch import materialize
from onsetflow.sources.store import Table


@dataclass(frozen=True, eq=False)
class Delivery:
    """A batch of late-arriving ``rows``, the previously ``known`` rows, and an identifying tag."""

    known: DataFrame
    rows: DataFrame
    tag: str
    is_replay: bool

    @classmethod
    def from_files(
        cls, known: DataFrame, table: str, location: Location, target: Table
    ) -> list["Delivery"]:
        """Return the pending deliveries from Parquet files with new rows for the input ``table``.

        ``target`` is the last table that a merge writes. A ledger next to it tracks every file by
        content digest, so files are deduplicated regardless of name or modification time, while
        duplicate rows are preserved. New files form one delivery, ordered after any whose merge was
        interrupted. If none are pending, the latest delivery is returned; merging it again is a
        no-op.
        """
        spark = known.sparkSession
        df = read_input_from_path(spark, location, table)
        df_with_file = df.withColumn("file", input_file_name())
        files = materialize(
            df_with_file.groupBy("file")
            .agg(content_digest(df.columns).alias("digest"))
            .groupBy("digest")
            .agg(F.min("file").alias("file"))
        )
        ledger = Table(spark, f"{target.folder.path}_ledger")
        new_files = (
            files.join(ledger.read(), "digest", "left_anti")
            if ledger.exists()
            else files
        )
        if not ledger.exists() or not new_files.isEmpty():
            ledger.append(
                new_files.select(
                    "digest", lit(ledger.folder.next_number()).alias("number")
                )
            )
        files, id_col = materialize(files.join(ledger.read(), "digest")), col("number")

        def build_delivery(delivery_id: int) -> "Delivery":
            earlier_df, delivery_df = (
                df_with_file.join(files.filter(condition), "file", "left_semi").drop(
                    "file"
                )
                for condition in (id_col < delivery_id, id_col == delivery_id)
            )
            return cls(
                known.unionByName(earlier_df),
                delivery_df,
                f"delivery.{delivery_id}",
                is_replay=False,
            )

        merged_tags = [
            version.tag for version in target.folder.history() if version.tag
        ]
        pending_df = files.filter(
            ~concat(lit("delivery."), id_col).isin(merged_tags)
        ).select(id_col)
        pending_ids = sorted(
            row.number for row in collect_small(pending_df.distinct(), "deliveries")
        )
        return [
            build_delivery(delivery_id)
            for delivery_id in pending_ids or [files.agg(F.max(id_col)).first()[0] or 0]
        ]

    @classmethod
    def replay(
        cls, history: DataFrame, time: str, hours: int, *other_inputs: DataFrame
    ) -> "Delivery":
        """Build a delivery of the ``history`` rows stored more than ``hours`` after their ``time``.

        ``other_inputs`` are the job's remaining inputs. A change to any input restarts the replay.
        """
        is_late = arrived_late(time, "storetime", hours * HOUR)
        tag = f"{compute_fingerprint(history, *other_inputs)}.{hours}"
        return cls(
            history.filter(~is_late), history.filter(is_late), tag, is_replay=True
        )

    def state_before(self, table: Table, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the table snapshot before this delivery, building it from known rows if needed."""
        if self.is_replay or not table.exists():
            table.replace_once(f"before.{self.tag}", build)
        return table.read(before=self.tag)
