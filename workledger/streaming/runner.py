"""Applying a rule to each micro-batch of a stream against published tables.

``run_stream`` reads a table as a file stream with its declared schema and
hands every micro-batch to ``foreachBatch``. Each batch is appended, as its
own folder, to the rows received so far; the rule then recomputes the
outputs that the batch can affect from everything received (rules judge
rows in entered_at or request order, so a late row can change later
verdicts), and the store
publishes the outputs together with the list of received batches and the
batch id in one marker. A replayed batch id is skipped, and the stream's
checkpoint keeps the progress, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.plans.publish import Store, Version
from workledger.schema import SPECS

# compute(everything received, this batch, previous version or None) -> tables to publish
Compute = Callable[[DataFrame, DataFrame, "Version | None"], dict[str, DataFrame]]


def make_handler(store: Store, spec_name: str, compute: Compute,
                 keep: Callable[[DataFrame], DataFrame] | None = None):
    """The foreachBatch function: append the batch, recompute, publish."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = store.latest()
        if latest is not None and latest.meta.get("batch_id", -1) >= batch_id:
            return
        rows = keep(batch) if keep is not None else batch
        part = f"{store.root}/received/batch_id={batch_id:09d}"
        rows.write.mode("overwrite").parquet(part)
        paths = list(latest.meta.get("received", [])) if latest is not None else []
        paths.append(part)
        spark = batch.sparkSession
        everything = spark.read.schema(SPECS[spec_name].schema).parquet(*paths)
        this_batch = spark.read.schema(SPECS[spec_name].schema).parquet(part)
        outputs = compute(everything, this_batch, latest)
        store.publish(outputs, {"batch_id": batch_id, "received": paths})

    return handle


def run_stream(spark: SparkSession, source_dir: str, table: str, store: Store, compute: Compute,
               keep: Callable[[DataFrame], DataFrame] | None = None,
               files_per_batch: int | None = None) -> Store:
    """Stream ``table`` from ``source_dir`` through ``compute`` until caught up.

    The table is one Parquet file, several files that begin with its name, or
    a folder of part files. ``files_per_batch`` limits a micro-batch; by
    default one takes all files that are there.
    """
    stream_to(spark, source_dir, table, store, make_handler(store, table, compute, keep), files_per_batch)
    return store


def stream_to(spark: SparkSession, source_dir: str, table: str, store: Store,
              handle: Callable[[DataFrame, int], None], files_per_batch: int | None = None) -> None:
    """Read ``table`` as a stream and hand each micro-batch to ``handle`` until caught up."""
    spec = SPECS[table]
    stream = (spark.readStream.schema(spec.schema)
              .option("recursiveFileLookup", "true"))
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    stream = stream.parquet(f"{source_dir}/{table}*.parquet")
    stream = stream.select([F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
    query = (stream.writeStream
             .foreachBatch(handle)
             .option("checkpointLocation", f"{store.root}/_stream_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
