"""Exact and near-duplicate line removal, using only DataFrame functions.

1. Drop exact duplicates, so that each boilerplate line is hashed and compared only once.
2. Compute a MinHash signature over each distinct line's character shingles and split it into LSH
   bands. Lines that agree on a band share a bucket.
3. Verify every bucket member against the bucket's most central line by exact Jaccard similarity.
   This resolves a large cluster of near-duplicates in linear time.
4. Verify members still outside the central line's component against all others that an exact bound
   cannot prune. This yields the same connected components as all similar pairs in all buckets,
   without enumerating those pairs.
5. Merge the edges with union-find and keep the first line of each component.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.corpus import select_document_texts, checkpoint_to_scratch
from wardflow.llm.line_minhash import (
    band_buckets,
    parity_sketches,
    find_shared_bucket_members,
    similar_pairs,
)
from wardflow.llm.line_shingles import SKETCH_WORDS, LineMatcher
from wardflow.llm.union_find import add_edges, find_connected_components, with_root
from wardflow.operators.joins import skew_join
from wardflow.sources.workspace import delete_scratch_tables

_TRIM_CHARS = " \t\r\v\f"
_LINES_PER_TILE = 256


def _with_lines(texts: DataFrame) -> DataFrame:
    return texts.withColumn("lines", F.split("text", "\n"))


def _line_id() -> Column:
    """Return the line id, which also serves as the corpus-wide sort key."""
    return F.struct("doc_id", "line_no")


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. `btrim` scans the whole line, so it runs only when needed."""
    needs_trim = F.lit(False)
    for character in _TRIM_CHARS:
        needs_trim |= line.startswith(character) | line.endswith(character)
    return F.when(needs_trim, F.btrim(line, F.lit(_TRIM_CHARS))).otherwise(line)


def _distinct_lines(texts: DataFrame, matcher: LineMatcher) -> DataFrame:
    """Return `doc_id`, `line_no` and `buckets` for the first occurrence of each non-blank line."""
    digest_cols = {
        f"digest_{seed}": F.xxhash64(F.lit(seed), "content") for seed in range(2)
    }
    first_occurrences = (
        texts.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("content", _trim_line(F.col("line")))
        .filter("content != ''")
        .withColumns(digest_cols)
        .groupBy(*digest_cols)
        .agg(F.min(F.struct("doc_id", "line_no", "content")).alias("first"))
        .select(*digest_cols, "first.*")
    )
    return checkpoint_to_scratch(
        band_buckets(first_occurrences, matcher).drop(*digest_cols), "distinct-lines"
    )


def _candidate_lines(
    texts: DataFrame, distinct_lines: DataFrame, matcher: LineMatcher
) -> DataFrame:
    """Return `line`, `content` and shared `buckets` for each distinct line that shares a bucket.

    `company` is the total size of those buckets, so it is highest at the centre of a cluster.
    """
    members = checkpoint_to_scratch(
        find_shared_bucket_members(distinct_lines), "bucket-members"
    )
    candidates_by_doc = (
        skew_join(members, members.groupBy("bucket").count(), "bucket")
        .repartition("doc_id")
        .groupBy("doc_id", "line_no")
        .agg(F.collect_list("bucket").alias("buckets"), F.sum("count").alias("company"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("line_no", "buckets", "company")).alias("wanted"))
    )
    content = _trim_line(F.col("lines")[F.col("line_no")])
    return (
        _with_lines(texts.join(candidates_by_doc, "doc_id"))
        .select("doc_id", "lines", F.inline("wanted"))
        .select(
            _line_id().alias("line"), content.alias("content"), "buckets", "company"
        )
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, matcher: LineMatcher
) -> DataFrame:
    """Return the line pairs whose exact Jaccard similarity meets the threshold."""
    contents = candidates.select("line", "content")
    pairs_with_content = (
        pairs.toDF("a", "b")
        .distinct()
        .join(contents.toDF("a", "of_a"), "a")
        .join(contents.toDF("b", "of_b"), "b")
    )
    return similar_pairs(pairs_with_content, "of_a", "of_b", matcher).select("a", "b")


def _non_centre_members(candidates: DataFrame) -> DataFrame:
    """Pair each `line` of each `bucket` with the bucket's `centre`.

    `followers` is the number of non-centre members. The centre's own row is not filtered out.
    """
    centrality = F.struct("company", (-F.length("content")).alias("brevity"), "line")
    bucket = F.explode("buckets").alias("bucket")
    members = candidates.withColumn("rank", centrality).select("line", "rank", bucket)
    centres = members.groupBy("bucket").agg(
        F.max("rank")["line"].alias("centre"), (F.count("*") - 1).alias("followers")
    )
    return skew_join(members.drop("rank"), centres, "bucket")


def _line_sketches(candidates: DataFrame, matcher: LineMatcher) -> DataFrame:
    """Return the shingle set `size` and parity `sketch` of each `line`."""
    sketches = parity_sketches(candidates.select("line.*", "content"), matcher)
    return sketches.select(_line_id().alias("line"), "size", "sketch")


def _cross_component_pairs(
    members: DataFrame, roots: DataFrame, candidates: DataFrame, matcher: LineMatcher
) -> DataFrame:
    """Return candidate pairs that share a bucket but belong to different components.

    At least one line of each pair is outside the centre's component (flagged as `stray`). These
    lines are joined to the bucket's members in tiles, to spread a large bucket across many tasks.
    """
    labelled = with_root(members.filter("followers > 1"), roots, "line", "root")
    labelled = with_root(labelled, roots, "centre", "centre").selectExpr(
        "*", "root != centre AS stray"
    )
    unmatched_counts = (
        labelled.filter("stray").groupBy("bucket").agg(F.count("*").alias("strays"))
    )
    unresolved = checkpoint_to_scratch(
        skew_join(labelled, unmatched_counts, "bucket"), "unsettled-lines"
    )
    sketches = _line_sketches(candidates.join(unresolved, "line", "left_semi"), matcher)
    sketched_members = checkpoint_to_scratch(
        unresolved.join(sketches, "line"), "sketched-lines"
    )

    def with_tile_keys(
        df: DataFrame, salted_col: str, replicated_col: str
    ) -> DataFrame:
        n_salts, n_replicas = (
            F.ceil(F.col(name) / _LINES_PER_TILE)
            for name in (salted_col, replicated_col)
        )
        df = df.withColumn(f"{salted_col}_tile", F.pmod(F.xxhash64("line"), n_salts))
        return df.withColumn(
            f"{replicated_col}_tile", F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )

    hamming_sql = " + ".join(
        f"bit_count(a.sketch[{n}] ^ b.sketch[{n}])" for n in range(SKETCH_WORDS)
    )
    max_diff_ratio = (1 - matcher.threshold) / (1 + matcher.threshold) + 1e-9
    left = with_tile_keys(
        sketched_members.filter("stray"), "strays", "followers"
    ).alias("a")
    right = with_tile_keys(sketched_members, "followers", "strays").alias("b")
    return (
        left.join(right, ["bucket", "strays_tile", "followers_tile"])
        .filter(f"abs(a.size - b.size) <= {max_diff_ratio}D * (a.size + b.size)")
        .filter(f"{hamming_sql} <= {max_diff_ratio}D * (a.size + b.size)")
        .filter("a.root != b.root AND (NOT b.stray OR a.line < b.line)")
        .select("a.line", "b.line")
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, matcher: LineMatcher
) -> DataFrame:
    """Return `doc_id` and `line_no` for each distinct line that is not first in its component."""
    members = checkpoint_to_scratch(_non_centre_members(candidates), "followers")
    edges = _verify_pairs(members.select("line", "centre"), candidates, matcher)
    roots = find_connected_components(edges)
    unresolved_pairs = _cross_component_pairs(members, roots, candidates, matcher)
    return add_edges(
        roots, _verify_pairs(unresolved_pairs, candidates, matcher)
    ).select("vertex.*")


def remove_repeated_lines(
    docs: DataFrame, matcher: LineMatcher = LineMatcher()
) -> DataFrame:
    """Remove exact and near-duplicate lines within and across documents.

    Returns one row per distinct document: `doc_id`, the remaining `text`, the original line count
    `n_lines`, and the `removed_lines` count.

    Text is split on line feeds, and lines are compared after trimming whitespace. In each connected
    component of matching lines, only the first by `doc_id` and position is kept. Blank lines are
    always kept. Null text counts as one blank line, and a document whose lines are all removed is
    returned with empty text.
    """
    texts = select_document_texts(docs)
    distinct_lines = _distinct_lines(texts, matcher)
    candidates = checkpoint_to_scratch(
        _candidate_lines(texts, distinct_lines, matcher), "suspect-lines"
    )
    retained = distinct_lines.join(
        _find_near_duplicate_lines(candidates, matcher),
        ["doc_id", "line_no"],
        "left_anti",
    )
    by_document = retained.repartition("doc_id").groupBy("doc_id")
    retained_line_nos = checkpoint_to_scratch(
        by_document.agg(F.collect_list("line_no").alias("firsts")), "first-lines"
    )
    delete_scratch_tables(distinct_lines)
    lines = F.col("lines")
    all_line_nos = F.sequence(F.lit(0), F.size("lines") - 1)
    other_line_nos = F.array_except(all_line_nos, F.coalesce("firsts", F.array()))
    duplicate_line_nos = F.filter(
        other_line_nos, lambda line_no: _trim_line(lines[line_no]) != ""
    )
    output_lines = F.transform(
        F.array_except(all_line_nos, "dropped"), lambda line_no: lines[line_no]
    )
    return (
        _with_lines(texts.join(retained_line_nos, "doc_id", "left"))
        .withColumn("dropped", duplicate_line_nos)
        .select(
            "doc_id",
            F.array_join(output_lines, "\n").alias("text"),
            F.size("lines").alias("n_lines"),
            F.size("dropped").alias("removed_lines"),
        )
    )
