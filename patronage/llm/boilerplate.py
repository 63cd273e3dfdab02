"""Remove boilerplate lines shared by many sites, using only built-in Spark SQL functions.

A line repeated within one site may be real content; one found on many sites is a cookie notice, a licence or
a template. Distinct sites per line are estimated with HyperLogLog sketches. These merge before the shuffle, so a
line on every page costs one small row per task. Only lines with estimates near the threshold are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.corpus import (
    WHITESPACE_CHARS,
    digest,
    index_range,
    let,
    pack_row,
    unpack_with_text,
    normalize_text,
)
from patronage.operators.skew import clear_partitioning_info
from patronage.sources.scratch import spool

MIN_SITES = 10
SKETCH_BITS = 12
# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6


def extract_line_occurrences(documents: DataFrame, site: str = "source") -> DataFrame:
    """Return ``text_key``, ``line_number``, ``line_hash`` and ``site_hash`` for every non-blank line."""
    text = normalize_text()
    keyed_df = documents.select(
        digest(text).alias("text_key"),
        F.xxhash64(site).alias("site_hash"),
        text.alias("text"),
    )
    lines_df = keyed_df.select(
        "text_key",
        "site_hash",
        F.posexplode(F.split("text", "\n")).alias("line_number", "line"),
    )
    trimmed_line = F.btrim("line", F.lit(WHITESPACE_CHARS))
    return (
        lines_df.filter(trimmed_line != "")
        .withColumn("line_hash", F.xxhash64(trimmed_line))
        .drop("line")
    )


def find_boilerplate_lines(
    occurrences_df: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return ``line_hash``, ``sites`` and ``is_exact`` for lines that occur on at least ``min_sites`` sites."""
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2, or every line would go")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site_hash", sketch_bits)).alias(
        "sites"
    )
    error_factor = 1 + _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    approx_counts_df = occurrences_df.groupBy("line_hash").agg(estimate)
    candidates_df = spool(
        approx_counts_df.filter(F.col("sites") >= math.floor(min_sites / error_factor))
    )
    is_certain = F.col("sites") > math.ceil(min_sites * error_factor)
    exact_counts_df = (
        clear_partitioning_info(
            occurrences_df.join(
                candidates_df.filter(~is_certain), "line_hash", "left_semi"
            ),
            "line_hash",
        )
        .groupBy("line_hash")
        .agg(
            F.count_distinct("site_hash").alias("sites"), F.lit(True).alias("is_exact")
        )
        .filter(F.col("sites") >= min_sites)
    )
    return (
        candidates_df.filter(is_certain)
        .withColumn("is_exact", F.lit(False))
        .unionByName(exact_counts_df)
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(index_range(F.size(lines)), line_numbers),
            lambda index: lines[index],
        )

    return F.concat_ws("\n", let(F.split(text, "\n"), filter_lines))


def remove_boilerplate(
    documents: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from ``text``, keeping every row.

    Lines are split on ``\\n``, trimmed and compared by a 64-bit hash. Blank lines are kept. Text with all its
    lines removed becomes empty, and null text stays null. Null sites count as one site, duplicate rows do not
    affect site counts, and IDs are ignored. ``n_chars``, if present, is recomputed for modified text, and
    ``count_as`` names a column for the number of lines removed. All other columns are unchanged.
    """
    occurrences_df = spool(extract_line_occurrences(documents, site))
    boilerplate_df = spool(
        find_boilerplate_lines(occurrences_df, min_sites, sketch_bits)
    )
    removals_df = spool(
        occurrences_df.join(boilerplate_df, "line_hash", "left_semi")
        .groupBy("text_key")
        .agg(F.collect_set("line_number").alias("removed"))
    )
    joined_df = documents.select(
        pack_row(), digest(normalize_text()).alias("text_key")
    ).join(removals_df, "text_key", "left")
    removed = F.col("removed")
    joined_df = joined_df.withColumn(
        "new_text",
        F.when(removed.isNotNull(), _remove_lines(normalize_text("row.text"), removed)),
    )
    count_cols = (
        {count_as: F.coalesce(F.array_size(removed), F.lit(0)).cast("long")}
        if count_as
        else {}
    )
    return unpack_with_text(joined_df, **count_cols)
