"""Corpus table readers and column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.skew import clear_partitioning_info
from patronage.sources.scratch import spool

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HOLDOUT_MODULUS = 5
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def normalize_text(column: str = "text") -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def digest(text: Column) -> Column:
    """Hash text to a 128-bit join key. A 64-bit hash would collide across billions of texts."""
    return F.unhex(F.md5(text))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if an array function references it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return an array from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the evaluation holdout set. Null IDs are never held out."""
    return F.coalesce(
        F.crc32(doc_id.cast("string")) % HOLDOUT_MODULUS == 0, F.lit(False)
    )


def get_training_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return the mean ``label`` per ``doc_id``, excluding the holdout set and labels other than 0 and 1."""
    is_training_label = (
        F.col("doc_id").isNotNull()
        & ~is_held_out(F.col("doc_id"))
        & F.col(label_col).cast("int").isin(0, 1)
    )
    return (
        labels_df.filter(is_training_label)
        .groupBy("doc_id")
        .agg(F.avg(F.col(label_col).cast("int")).alias("label"))
    )


def pack_row() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **output_cols: Column) -> DataFrame:
    """Undo :func:`pack_row`. Each of ``output_cols`` replaces the column of the same name, or is appended."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {name.lower(): value.alias(name) for name, value in output_cols.items()}
    return df.select(*columns.values())


def unpack_with_text(df: DataFrame, **output_cols: Column) -> DataFrame:
    """Like :func:`unpack_row`, but update ``text`` and, if present, ``n_chars`` where ``new_text`` is not null."""
    output_cols["text"] = F.coalesce("new_text", "row.text")
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        output_cols["n_chars"] = F.coalesce(
            F.length("new_text").cast(row_schema["n_chars"].dataType), "row.n_chars"
        )
    return unpack_row(df, **output_cols)


def row_key() -> Column:
    """Hash all columns into a row key. Unlike an ID, it is never null and is shared only by duplicate rows."""
    return digest(F.to_json(F.struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS)).alias(
        "row_key"
    )


def fetch_selected_rows(documents: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Fetch the full rows for selections made on a narrow projection.

    Each selection specifies a ``row_key``, the number of ``copies`` to return, and whether the row has duplicates
    in ``documents`` (``repeats``). Such rows are deduplicated first to avoid join fan-out.
    """
    selections_df = spool(selections_df.filter(F.col("copies") > 0))
    keyed_df = documents.select(pack_row(), row_key())
    matched_df = keyed_df.join(selections_df.filter(~F.col("repeats")), "row_key")
    duplicate_selections_df = selections_df.filter("repeats")
    if not duplicate_selections_df.isEmpty():
        duplicate_rows_df = clear_partitioning_info(
            keyed_df.join(duplicate_selections_df, "row_key", "left_semi"), "row_key"
        )
        matched_df = matched_df.unionByName(
            spool(duplicate_rows_df.dropDuplicates(["row_key"])).join(
                duplicate_selections_df, "row_key"
            )
        )
    return unpack_row(
        matched_df.select("row", F.explode(index_range(F.col("copies").cast("int"))))
    )
