"""Streams that upsert or deduplicate into tables, one micro-batch at a time.

Both use ``foreachBatch``: each micro-batch is a plain DataFrame, so the
batch logic is ordinary joins and aggregations.  Every batch writes to a
folder named by its batch id with overwrite, and only reads what earlier
batch ids wrote, so a batch replayed after a failure writes the same rows
again instead of appending them twice; the checkpoint records which
batches are done.

* ``payments_dedup_stream``: each payment's first-arriving delivery is
  appended once.  Within a batch the delivery with the least ingested_at
  wins; a payment already in the output (from any earlier batch) is never
  appended again, however late a re-delivery arrives.
* ``member_updates_stream_upsert``: the member snapshot with the change feed
  applied.  Changes take effect in (changed_at, change_id) order, not in
  arrival order; the snapshot keeps each member's last applied change and
  remembers deletions, so an older change can neither overwrite a newer
  one nor revive a deleted member.
"""

from __future__ import annotations

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.deliveries import first_payments
from tallyspark.plans.members import SNAPSHOT_COLUMNS, distinct_changes
from tallyspark.sinks.versions import read_latest, version_path, write_version
from tallyspark.sources.tables import schema_of
from tallyspark.storage import filesystem as filesystem_of

# --------------------------------------------------------------------------
# payments_dedup_stream
# --------------------------------------------------------------------------


def _dedup_batch(spark: SparkSession, output_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        first = first_payments(batch)
        earlier = None
        filesystem, base = filesystem_of(output_dir)
        if filesystem.get_file_info(base).type != FileType.NotFound:
            earlier = (spark.read.schema(schema_of("payments").add("batch", "long")).parquet(output_dir)
                            .where(F.col("batch") < batch_id).select("payment_id"))
        new = first if earlier is None else first.join(earlier, "payment_id", "left_anti")
        (new.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}"))
    return handle


def run_payments_dedup_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int = 1) -> DataFrame:
    """Append each payment's first-arriving delivery from the files in ``source_dir``
    to the table at ``output_dir``; returns the table."""
    stream = (spark.readStream.schema(schema_of("payments"))
                   .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    query = (stream.writeStream.foreachBatch(_dedup_batch(spark, output_dir))
                   .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_dedup_table(spark, output_dir)


PAYMENTS_DEDUP_STREAM_SQL = """
SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ingested_at) = 1
"""


def read_dedup_table(spark: SparkSession, output_dir: str) -> DataFrame:
    cols = [f.name for f in schema_of("payments").fields]
    return spark.read.schema(schema_of("payments").add("batch", "long")).parquet(output_dir).select(*cols)


# --------------------------------------------------------------------------
# member_updates_stream_upsert
# --------------------------------------------------------------------------

def initial_snapshot(members: DataFrame) -> DataFrame:
    """The snapshot table before any change: members with no applied change."""
    return members.select(*SNAPSHOT_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("applied_at"),
                          F.lit(None).cast("bigint").alias("applied_id"), F.lit(False).alias("deleted"))


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a batch of changes: per member the last change by (changed_at, change_id)
    wins if it is newer than the member's applied change."""
    last = (distinct_changes(changes).groupBy("member_id")
            .agg(F.max_by(F.struct("op", "level", "city", "nickname", "changed_at", "change_id"),
                          F.struct("changed_at", "change_id")).alias("c")))
    merged = snapshot.join(last, "member_id", "full_outer")
    newer = F.col("c").isNotNull() & (
        F.col("applied_at").isNull()
        | (F.struct(F.col("c.changed_at"), F.col("c.change_id")) > F.struct("applied_at", "applied_id")))
    is_delete = F.col("c.op") == "D"

    def pick(new, old):
        return F.when(newer, new).otherwise(old)

    return merged.select(
        "member_id", "member_no",
        pick(F.col("c.nickname"), F.col("nickname")).alias("nickname"), "gender",
        pick(F.col("c.city"), F.col("city")).alias("city"),
        pick(F.col("c.level"), F.col("level")).alias("level"),
        "signup_at", "birth_date", "referrer_id",
        pick(F.col("c.changed_at"), F.col("applied_at")).alias("applied_at"),
        pick(F.col("c.change_id"), F.col("applied_id")).alias("applied_id"),
        pick(is_delete, F.coalesce(F.col("deleted"), F.lit(False))).alias("deleted"))


def _upsert_batch(spark: SparkSession, table_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        current = read_latest(spark, table_dir, before=batch_id + 1)
        write_version(apply_changes(current, batch), table_dir, version=batch_id + 1)
    return handle


def run_member_upsert_stream(spark: SparkSession, members: DataFrame, source_dir: str, table_dir: str,
                             checkpoint_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Start the snapshot table at ``table_dir`` from ``members`` (version 0) unless it
    exists, apply the change files of ``source_dir`` as a stream, and return the
    current snapshot (members present, deletions left out)."""
    if read_latest(spark, table_dir) is None:
        initial_snapshot(members).write.mode("overwrite").parquet(version_path(table_dir, 0))
    stream = (spark.readStream.schema(schema_of("member_updates"))
                   .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    query = (stream.writeStream.foreachBatch(_upsert_batch(spark, table_dir))
                   .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_members(spark, table_dir)


def current_members(spark: SparkSession, table_dir: str) -> DataFrame:
    table = read_latest(spark, table_dir)
    return table.where(~F.col("deleted")).select(*SNAPSHOT_COLUMNS)
