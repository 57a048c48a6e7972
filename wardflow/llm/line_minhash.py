"""MinHash buckets, exact similarity and parity sketches of lines, using only DataFrame functions.

Two lines share a bucket here if and only if they share one in `LineMatcher.buckets`.
"""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.line_shingles import SKETCH_WORDS, LineMatcher
from wardflow.session import temporary_settings

_CHARACTER_BYTES = 4
_SHINGLES_PER_ROW = 16
_INITIAL_DONOR_CELLS = 12
_MIN_LONG = -(1 << 63)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15 - (1 << 64)
_ANSI_DISABLED_CONF = {"spark.sql.ansi.enabled": "false"}
_LINES_PER_PROBE = 128
_MAX_HOT_BUCKETS = 1 << 16

_ansi_conf_lock = Lock()


def _shingle_hashes(content_col: str, matcher: LineMatcher) -> Column:
    """Hash every shingle of a line, slicing UTF-32 bytes to avoid rescanning from the start."""
    n_bytes = matcher.shingle_chars * _CHARACTER_BYTES

    def hash_shingles(encoded: Column) -> Column:
        last_start = F.greatest(F.length(encoded) - (n_bytes - 1), F.lit(1))
        starts = F.sequence(F.lit(1), last_start, F.lit(_CHARACTER_BYTES))
        return F.transform(
            starts, lambda start: F.xxhash64(F.substring(encoded, start, n_bytes))
        )

    # Bind the bytes to a lambda variable, since a column would be copied for every shingle.
    return F.transform(F.array(F.encode(content_col, "UTF-32")), hash_shingles)[0]


def _with_rolling_hashes(
    df: DataFrame, passthrough_cols: Sequence[str], n_values: int, width: int
) -> DataFrame:
    """Replace the `hash_<n>` columns with a hash of each `width`-wide window, as `rolling_hashes` does.

    Expressions capture the ANSI mode when they are built, so it only needs to be disabled here.
    """
    current_width = 1
    with _ansi_conf_lock, temporary_settings(df.sparkSession, _ANSI_DISABLED_CONF):
        while current_width < width:
            step = min(current_width, width - current_width)
            current_width, n_values = current_width + step, n_values - step
            combine_sql = f"(hash_{{0}} * {_HASH_MULTIPLIER}L + hash_{{1}}) * {_HASH_MULTIPLIER}L AS hash_{{0}}"
            mix_sql = "hash_{0} ^ shiftrightunsigned(hash_{0}, 32) AS hash_{0}"
            for sql in (combine_sql, mix_sql):
                df = df.selectExpr(
                    *passthrough_cols,
                    *(sql.format(n, n + step) for n in range(n_values)),
                )
    return df


def _hash_rows(lines: DataFrame, matcher: LineMatcher, cell_bits: int) -> DataFrame:
    """Return each line's shingle hashes, several per row, with the cell index in the top bits.

    A partial row is padded with its first hash.
    """
    keys = lines.drop("content").columns
    width = matcher.shingle_chars
    n_chars = _SHINGLES_PER_ROW + width - 1
    n_cells = matcher.bands * matcher.band_hashes
    padded = F.expr(
        f"if(length(content) < {width}, rpad(content, {width}, char(10)), content)"
    )
    chunk_pattern = F.lit(f"(?s)(?=(.{{{width},{n_chars}}})).{{1,{_SHINGLES_PER_ROW}}}")
    code_points = (
        f"nvl(ascii(substr(piece, {n + 1}, 1)), 0L) AS hash_{n}" for n in range(n_chars)
    )
    chunks = lines.select(
        *keys, F.explode(F.regexp_extract_all(padded, chunk_pattern)).name("piece")
    )
    # Each generator starts a new codegen method. A single method would be too large to JIT-compile.
    codegen_split = {"n_chars": F.explode(F.array("n_chars"))}
    characters = chunks.selectExpr(
        *keys, "length(piece) AS n_chars", *code_points
    ).withColumns(codegen_split)
    padded_hashes = (
        f"if(n_chars >= {n + width}, hash_{n}, hash_0)"
        for n in range(_SHINGLES_PER_ROW)
    )
    cell_sql = (
        f"shiftleft(shiftright((hash_{{0}} & 65535) * {n_cells}, 16), {64 - cell_bits})"
    )
    prefixed_hash_sql = (
        f"{cell_sql} | shiftrightunsigned(hash_{{0}}, {cell_bits}) AS hash_{{0}}"
    )
    return (
        _with_rolling_hashes(characters, [*keys, "n_chars"], n_chars, width)
        .withColumns(codegen_split)
        .selectExpr(
            *keys, *(f"{value} AS hash_{n}" for n, value in enumerate(padded_hashes))
        )
        .selectExpr(*keys, *map(prefixed_hash_sql.format, range(_SHINGLES_PER_ROW)))
    )


def _empty_cell_sql(cell_bits: int) -> str:
    """Return SQL for the empty-cell sentinel, which exceeds the value of any non-empty cell."""
    return f"{_MIN_LONG + (1 << 64 - cell_bits)}L"


def _cell_bitmap_sql(cell_bits: int) -> str:
    """Return SQL for a bitmap of the cell indices (modulo 64) present in a row of `_hash_rows`."""
    cells = (
        f"shiftrightunsigned(hash_{n}, {64 - cell_bits})"
        for n in range(_SHINGLES_PER_ROW)
    )
    return " | ".join(f"shiftleft(1L, int({cell}))" for cell in cells)


def _cell_minimum_sql(cell: int, cell_bits: int) -> str:
    """Return SQL for the minimum hash whose top bits equal `cell`.

    The XOR maps only this cell's hashes below the `_empty_cell_sql` sentinel.
    """
    xor_mask = _MIN_LONG + (cell << 64 - cell_bits)
    sentinel = _empty_cell_sql(cell_bits)
    masked_hashes = ", ".join(
        f"hash_{n} ^ {xor_mask}L" for n in range(_SHINGLES_PER_ROW)
    )
    return f"min(if((hit & shiftleft(1L, {cell % 64})) = 0, {sentinel}, least({sentinel}, {masked_hashes})))"


def _densify_sql(donor_cells: Sequence[int], cell_bits: int) -> str:
    """Return SQL for the value of the first non-empty donor cell in `minima`."""
    sentinel = _empty_cell_sql(cell_bits)
    when_clauses = (
        f"WHEN minima[{n}] < {sentinel} THEN minima[{n}]"
        for n in donor_cells[:_INITIAL_DONOR_CELLS]
    )
    # Few lines need more than the initial donors, and a fallback loop keeps the generated code small.
    donor_values = f"transform(array({', '.join(map(str, donor_cells))}), lender -> minima[lender])"
    return f"CASE {' '.join(when_clauses)} ELSE filter({donor_values}, value -> value < {sentinel})[0] END"


def band_buckets(lines: DataFrame, matcher: LineMatcher) -> DataFrame:
    """Replace each line's `content` with `buckets`, one hash per band of its MinHash signature.

    Each shingle is hashed once and assigned to one cell, which keeps its minimum hash. Empty cells
    are filled from non-empty donor cells (optimal densification; Shrivastava, 2017).

    The other columns form the line's key. If `lines` is partitioned by them, no shuffle is needed.
    """
    keys = lines.drop("content").columns
    donor_orders = matcher.lending_orders
    bands = matcher.bands
    cell_bits = len(donor_orders).bit_length()
    minima = ", ".join(
        _cell_minimum_sql(cell, cell_bits) for cell in range(len(donor_orders))
    )
    cells = [_densify_sql(donor_cells, cell_bits) for donor_cells in donor_orders]
    buckets = ", ".join(
        f"xxhash64({n}, {', '.join(cells[n::bands])})" for n in range(bands)
    )
    return (
        _hash_rows(lines, matcher, cell_bits)
        .withColumn("hit", F.expr(_cell_bitmap_sql(cell_bits)))
        .groupBy(*keys)
        .agg(F.expr(f"array({minima}) AS minima"))
        .selectExpr(*keys, f"array({buckets}) AS buckets")
    )


def find_shared_bucket_members(
    lines: DataFrame, lines_per_probe: int = _LINES_PER_PROBE
) -> DataFrame:
    """Return `bucket`, `doc_id` and `line_no` for every member of a bucket with multiple members.

    `lines` holds materialized rows of `doc_id`, `line_no` and `buckets`. A bucket with two sampled
    lines is known to be shared, so its members need not be shuffled to one task to be counted.
    Sampling only mitigates skew from hot buckets and never changes the result.
    """

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.select(F.explode("buckets").alias("bucket"), "doc_id", "line_no")

    sampled = explode_buckets(
        lines.filter(F.xxhash64("doc_id", "line_no") % lines_per_probe == 0)
    )
    shared_buckets = sampled.groupBy("bucket").count().filter("count > 1")
    hot_buckets = shared_buckets.orderBy(F.desc("count"), "bucket").limit(
        _MAX_HOT_BUCKETS
    )
    is_hot = F.isnotnull("count")
    partition_key = F.when(is_hot, F.xxhash64("bucket", "doc_id", "line_no")).otherwise(
        F.col("bucket")
    )
    return (
        explode_buckets(lines)
        .join(F.broadcast(hot_buckets), "bucket", "left")
        .withColumns({"place": partition_key, "crowd": F.when(is_hot, F.col("bucket"))})
        .withColumn("met", F.count("*").over(Window.partitionBy("place")))
        .filter("met > 1 OR crowd IS NOT NULL")
        .selectExpr("coalesce(crowd, place) AS bucket", "doc_id", "line_no")
    )


def similar_pairs(
    pairs: DataFrame, left_col: str, right_col: str, matcher: LineMatcher
) -> DataFrame:
    """Keep rows whose two text columns match by exact Jaccard similarity, then drop both columns."""

    def meets_threshold(total_size: Column) -> Column:
        return (total_size - F.col("either")) / F.col("either") >= matcher.threshold

    # Counting duplicate shingles gives an upper bound on similarity, which prunes most non-matches.
    may_match = meets_threshold(F.size(left_col) + F.size(right_col))
    is_match = meets_threshold(
        F.size(F.array_distinct(left_col)) + F.size(F.array_distinct(right_col))
    )
    return (
        pairs.withColumns(
            {name: _shingle_hashes(name, matcher) for name in (left_col, right_col)}
        )
        # Using a generator prevents Spark from inlining the shingling into the filter.
        .withColumn(
            "either", F.explode(F.array(F.size(F.array_union(left_col, right_col))))
        )
        .filter(F.when(may_match, is_match).otherwise(False))
        .drop(left_col, right_col, "either")
    )


def parity_sketches(lines: DataFrame, matcher: LineMatcher) -> DataFrame:
    """Replace each line's `content` with its distinct shingle count (`size`) and parity `sketch`.

    The sketch is a bitmap in which each distinct shingle flips one bit. Shared shingles cancel out,
    so the Hamming distance between two sketches is at most the size of the shingle sets' symmetric
    difference. The other columns form the line's key.
    """
    keys = lines.drop("content").columns
    shingles = F.array_distinct(_shingle_hashes("content", matcher))
    bit = "shiftleft(1L, int(hash & 63))"
    word = f"pmod(shiftright(hash, 6), {SKETCH_WORDS})"
    words = (F.expr(f"bit_xor(if(word = {n}, bit, 0L))") for n in range(SKETCH_WORDS))
    return (
        lines.withColumn("shingles", shingles)
        # A plain explode would compute the shingles twice, once just to check for an empty array.
        .select(*keys, F.explode_outer("shingles").alias("hash"))
        .selectExpr(*keys, f"{bit} AS bit", f"{word} AS word")
        .groupBy(*keys)
        .agg(F.count("*").alias("size"), F.array(*words).alias("sketch"))
    )
