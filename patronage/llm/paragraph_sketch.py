"""Document fingerprints for paragraph-level diffs between versions, using only Spark SQL functions.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011). Each paragraph digest is
inserted into one cell in each of three hash tables. A cell stores only a count, the XOR of its digests and the
XOR of their checksums. Subtracting two fingerprints cancels their shared paragraphs. The difference is decoded
by peeling: a digest is recovered from a pure cell (one with a single digest) and removed from all its cells,
exposing more pure cells until the sketch is empty. If peeling stalls, the tables were too small for the
difference, and it is retried with wider ones.

A sketch is stored as a sorted array of its non-empty cells. All operations are row-local and need no shuffle.
They are sort-based, so each peeling round takes O(n log n) time for a document with n paragraphs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.corpus import (
    WHITESPACE_CHARS,
    index_range,
    let,
    pack_row,
    unpack_row,
    normalize_text,
)

SKETCH_WIDTH = 8
NUM_HASH_TABLES = 3
WIDTH_GROWTH_FACTOR = 4
# The initial width times WIDTH_GROWTH_FACTOR to this power exceeds the paragraph count of any Spark string.
_MAX_ATTEMPTS = 20
# A sketch that needs more rounds is near capacity; it is treated as a decode failure and retried at a larger width.
_PEELING_ROUNDS = 24
_CHANGES_SCHEMA = "struct<removed: array<long>, added: array<long>, width: long>"


def paragraph_digests(text: Column, separator: str = "\n") -> Column:
    """Return the distinct 64-bit digests of the non-blank paragraphs, after trimming whitespace."""
    paragraphs = F.transform(
        F.split(text, separator),
        lambda paragraph: F.btrim(paragraph, F.lit(WHITESPACE_CHARS)),
    )
    return F.array_distinct(
        F.transform(
            F.array_remove(paragraphs, ""), lambda paragraph: F.xxhash64(paragraph)
        )
    )


def _checksum(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(NUM_HASH_TABLES))


def _cell(
    cell_index: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return F.struct(
        cell_index.alias("cell"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("checksum"),
    )


def _build_entries(digests: Column, count: int, width: Column | int) -> Column:
    """Build one cell entry with the given ``count`` for each digest in each hash table."""

    def build_digest_entries(digest: Column) -> Column:
        cell_indices = [
            table * width + F.pmod(F.xxhash64(digest, F.lit(table)), width)
            for table in range(NUM_HASH_TABLES)
        ]
        return F.array(
            *[
                _cell(cell_index, F.lit(count), digest, _checksum(digest))
                for cell_index in cell_indices
            ]
        )

    return F.flatten(F.transform(digests, build_digest_entries))


def _add_cells(one: Column, other: Column) -> Column:
    digest = one.digest.bitwiseXOR(other.digest)
    checksum = one.checksum.bitwiseXOR(other.checksum)
    return _cell(one.cell, one["count"] + other["count"], digest, checksum)


def _build_sketch(entries: Column) -> Column:
    """Aggregate entries by cell index into a sketch, dropping cells that cancel to zero."""

    def aggregate_by_cell(sorted_entries: Column) -> Column:
        def is_group_start(index: Column) -> Column:
            return ~sorted_entries[index].cell.eqNullSafe(
                F.get(sorted_entries, index - 1).cell
            )

        def sum_group(start: Column, next_start: Column) -> Column:
            rest = F.slice(
                sorted_entries,
                start + 2,
                F.coalesce(next_start, F.size(sorted_entries)) - start - 1,
            )
            return F.aggregate(rest, sorted_entries[start], _add_cells)

        group_starts = F.filter(index_range(F.size(sorted_entries)), is_group_start)
        return let(
            group_starts,
            lambda starts: F.transform(
                starts, lambda start, i: sum_group(start, F.get(starts, i + 1))
            ),
        )

    cells = let(F.sort_array(entries), aggregate_by_cell)
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0) | (cell.digest != 0) | (cell.checksum != 0),
    )


def sketch(digests: Column, width: Column | int = SKETCH_WIDTH) -> Column:
    """Build the sketch of a set of digests, with ``width`` cells per hash table."""
    return _build_sketch(_build_entries(digests, 1, width))


def subtract_sketches(one: Column, other: Column) -> Column:
    """Subtract ``other`` from ``one``. Both sketches must have the same width."""
    return _build_sketch(
        F.concat(
            one,
            F.transform(
                other, lambda c: _cell(c.cell, -c["count"], c.digest, c.checksum)
            ),
        )
    )


def peel_sketch(difference: Column, width: Column | int = SKETCH_WIDTH) -> Column:
    """Decode a difference sketch into ``removed`` and ``added`` digests, with any undecoded cells in ``left``."""

    def build_state(remaining: Column, removed: Column, added: Column) -> Column:
        return F.struct(
            remaining.alias("left"), removed.alias("removed"), added.alias("added")
        )

    def peel_round(state: Column, _: Column) -> Column:
        def find_pure_digests(count: int) -> Column:
            pure_cells = F.filter(
                state.left,
                lambda c: (c["count"] == count) & (c.checksum == _checksum(c.digest)),
            )
            return F.array_distinct(pure_cells.digest)

        def remove_digests(recovered: Column) -> Column:
            remaining = _build_sketch(
                F.concat(
                    state.left,
                    _build_entries(recovered[0], -1, width),
                    _build_entries(recovered[1], 1, width),
                )
            )
            next_state = build_state(
                remaining,
                F.concat(state.removed, recovered[0]),
                F.concat(state.added, recovered[1]),
            )
            return F.when(F.size(F.flatten(recovered)) > 0, next_state).otherwise(state)

        return F.when(
            F.size(state.left) > 0,
            let(F.array(find_pure_digests(1), find_pure_digests(-1)), remove_digests),
        ).otherwise(state)

    empty_array = F.array().cast("array<long>")
    return F.aggregate(
        F.array_repeat(F.lit(0), _PEELING_ROUNDS),
        build_state(difference, empty_array, empty_array),
        peel_round,
    )


def reconcile_sets(one: Column, other: Column, width: int = SKETCH_WIDTH) -> Column:
    """Return the digests ``removed`` from ``one``, those ``added`` in ``other``, and the ``width`` that decoded them."""

    def try_width(result: Column, attempt_width: Column) -> Column:
        def extract_changes(peeled: Column) -> Column:
            changes = F.struct(
                peeled.removed.alias("removed"),
                peeled.added.alias("added"),
                attempt_width.alias("width"),
            )
            return F.when(F.size(peeled.left) == 0, changes)

        return F.coalesce(
            result,
            let(
                peel_sketch(
                    subtract_sketches(
                        sketch(one, attempt_width), sketch(other, attempt_width)
                    ),
                    attempt_width,
                ),
                extract_changes,
            ),
        )

    widths = F.lit(
        [width * WIDTH_GROWTH_FACTOR**retry for retry in range(_MAX_ATTEMPTS)]
    ).cast("array<long>")
    return F.aggregate(widths, F.lit(None).cast(_CHANGES_SCHEMA), try_width)


def serialize_sketch(cells: Column, width: int = SKETCH_WIDTH) -> Column:
    """Serialize a sketch to a string: its dimensions, then each cell's index, count, digest and checksum in hex."""
    hex_cells = F.transform(
        cells,
        lambda c: F.concat_ws(
            ":", *map(F.hex, (c.cell, c["count"], c.digest, c.checksum))
        ),
    )
    return F.concat_ws(" ", F.lit(f"{NUM_HASH_TABLES}x{width}"), hex_cells)


def compare_versions(
    documents: DataFrame,
    versions: Mapping[str, str],
    width: int = SKETCH_WIDTH,
    separator: str = "\n",
) -> DataFrame:
    """Add a ``fingerprint`` of each ``text`` and compare the text with ``versions``, a name-to-column mapping.

    For each name, adds ``<name>_fingerprint``, ``<name>_changes`` (see :func:`reconcile_sets`) and
    ``near_<name>``, the Jaccard similarity of the two paragraph sets. ``separator`` is a regular expression.
    Paragraph order and duplicate paragraphs are ignored. A null or blank text has no paragraphs, and two such
    texts have similarity 1. Rows are processed independently, so IDs and duplicate rows have no effect. Other
    columns are preserved unless their names collide with an added column.
    """

    def compare_document(digests: Column) -> Column:
        def compare_version(version_digests: Column) -> Column:
            def build_result(changes: Column) -> Column:
                intersection_size = F.size(digests) - F.size(changes.removed)
                union_size = F.size(digests) + F.size(changes.added)
                similarity = F.coalesce(
                    F.try_divide(intersection_size, union_size), F.lit(1.0)
                )
                fingerprint = serialize_sketch(sketch(version_digests, width), width)
                return F.struct(
                    fingerprint.alias("fingerprint"),
                    changes.alias("changes"),
                    similarity.alias("near"),
                )

            return let(reconcile_sets(digests, version_digests, width), build_result)

        digests_by_version = F.array(
            *[
                paragraph_digests(normalize_text(column), separator)
                for column in versions.values()
            ]
        )
        comparisons = F.transform(
            digests_by_version.cast("array<array<long>>"), compare_version
        )
        return F.struct(
            serialize_sketch(sketch(digests, width), width).alias("fingerprint"),
            comparisons.alias("versions"),
        )

    # Use a generator: a projection could be collapsed into its consumers and recomputed for each reference.
    comparison_generator = F.inline(
        F.transform(
            F.array(paragraph_digests(normalize_text(), separator)), compare_document
        )
    )
    output_columns = {"fingerprint": F.col("fingerprint")}
    for index, name in enumerate(versions):
        version = F.col("versions")[index]
        output_columns |= {
            f"{name}_fingerprint": version.fingerprint,
            f"{name}_changes": version.changes,
        }
        output_columns[f"near_{name}"] = version.near
    return unpack_row(
        documents.select(pack_row(), comparison_generator), **output_columns
    )
