"""Backfill a streaming job from stored tables."""

from __future__ import annotations

import json
import math
import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.ranking import row_in_partition
from patronage.session import run_concurrently
from patronage.sources.files import AtomicBatchFolder, HadoopPath
from patronage.sources.schemas import TableSpec
from patronage.sources.store import Store
from patronage.sources.tables import (
    MAX_BATCH_FILES,
    Tables,
    read_tables,
    read_parquet_stream,
)
from patronage.streaming.runner import StreamJob

# With this trigger interval, a query runs its first micro-batch immediately and then idles.
_SINGLE_BATCH_TRIGGER_INTERVAL = "100000 days"
# Each staged batch records, per table, its input paths (``sources``) and its output file count (``files``).
_MANIFEST = "_manifest.json"
# Spark formats local URIs inconsistently, with either one or three slashes after the scheme.
_URI_SCHEME_PATTERN = r"^\w+:/+"


def _filter_by_file_path(df: DataFrame, file_paths: list[str]) -> DataFrame:
    """Return the rows from ``file_paths``. Spark applies the filter during file listing and opens no other files."""
    path_expr = f"regexp_replace(_metadata.file_path, r'{_URI_SCHEME_PATTERN}', '')"
    return (
        df.filter(f"{path_expr} IN ({', '.join(map(json.dumps, file_paths))})")
        if file_paths
        else df.limit(0)
    )


def _write_slices(df: DataFrame, num_slices: int, folder: HadoopPath) -> int:
    """Write ``df`` as consecutive slices in storage order and return the file count, which is at least one."""
    numbered = df.withColumn("place", row_in_partition(F.monotonically_increasing_id()))
    max_partition_rows = numbered.agg(F.max("place") + 1).scalar()
    sliced = numbered.withColumn(
        "slice", F.floor(F.col("place") * num_slices / max_partition_rows)
    ).drop("place")
    sliced.write.partitionBy("slice").parquet(folder.uri)
    if not folder.names():
        df.limit(0).write.parquet((folder / "slice=0").uri)
    return sum(len((folder / name).names()) for name in folder.names())


def _stage_new_files(
    job: StreamJob, staging: AtomicBatchFolder, num_slices: int
) -> dict:
    """Copy the rows of all unstaged input files to ``staging`` and return the latest manifest."""
    manifests = [
        json.loads((batch_dir / _MANIFEST).read_text()) for batch_dir in staging
    ]
    new_files = {}
    for table in job.inputs:
        staged = {
            path for manifest in manifests for path in manifest[table.name]["sources"]
        }
        new_files[table] = sorted(
            {
                re.sub(_URI_SCHEME_PATTERN, "", path)
                for path in job.static[table].inputFiles()
            }
            - staged
        )
    if manifests and not any(new_files.values()):
        return manifests[-1]

    def stage_table(table: TableSpec, temp_dir: HadoopPath) -> tuple[str, dict]:
        num_files = _write_slices(
            _filter_by_file_path(job.static[table], new_files[table]),
            num_slices,
            temp_dir / table.name,
        )
        return table.name, {"sources": new_files[table], "files": num_files}

    with staging.add() as temp_dir:
        manifest = dict(
            run_concurrently(
                job.store.spark,
                [partial(stage_table, table, temp_dir) for table in job.inputs],
            )
        )
        temp_dir.add_file(_MANIFEST, json.dumps(manifest))
    return manifest


def _run_one_batch(job: StreamJob, streams: Tables) -> None:
    query = job.start(streams, every=_SINGLE_BATCH_TRIGGER_INTERVAL)
    try:
        while not query.awaitTermination(0.05) and query.lastProgress is None:
            pass
    finally:
        query.stop()


def replay(
    job_class: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    num_batches: int = 3,
) -> DataFrame:
    """Run a job on the unprocessed files in ``data_dir`` in about ``num_batches`` batches and return its result.

    New files are staged in slices, so even a single file produces several micro-batches. The job is stopped
    and restarted after its first batch to verify checkpoint recovery before a long backfill depends on it.
    An interrupted backfill resumes from its checkpoint.
    """
    job = job_class(Store(spark, output_dir), read_tables(spark, data_dir))
    staging = AtomicBatchFolder(job.work_folder / "feed")
    manifest = _stage_new_files(job, staging, num_batches)

    def open_stream(table: TableSpec) -> DataFrame:
        files_per_trigger = min(
            math.ceil(manifest[table.name]["files"] / num_batches), MAX_BATCH_FILES
        )
        path_glob = f"{staging.pattern}/{table.name}"
        return read_parquet_stream(
            spark,
            table,
            path_glob,
            maxFilesPerTrigger=files_per_trigger,
            recursiveFileLookup=True,
        )

    streams = Tables(open_stream)
    if not job.batches_applied:
        _run_one_batch(job, streams)
    job.start(streams).awaitTermination()
    return job.read()
