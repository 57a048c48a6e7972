"""Mix sources to target weights by capped water-filling, using only DataFrame functions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.corpus import (
    WORD,
    deduplicate_by_doc_id,
    null_to_empty,
    checkpoint_to_scratch,
)
from wardflow.operators.ordering import with_rank, with_running_sums

# Adds a non-negative `weight` to a table with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

_DOCUMENTS_PER_CHUNK = 1024


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. Unlisted sources and the null source get `default_weight`."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return sources.join(weight_lookup, "source", "left").fillna(
            float(default_weight), "weight"
        )

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code-point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = F.asc_nulls_last("source")
        partitioned = sources.repartitionByRange(order).withColumn(
            "part", F.spark_partition_id()
        )
        ranked = with_rank(
            checkpoint_to_scratch(partitioned, "sources"), [], [order], F.col("part")
        )
        weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
        weight = F.lit([float(weight) for weight in weights])[weight_idx]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def with_targets(sources: DataFrame, epochs: float, max_epochs: float) -> DataFrame:
    """Add each source's `target` size to materialized rows of `source_size` and `weight`.

    A budget of `epochs` times the total size is allocated by weight. Each source is capped at
    `max_epochs` times its own size, and the excess is redistributed until none exceeds its cap. If
    all are capped, the mixture falls short of the budget. Each pass caps at least one more source.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (epochs * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _with_copies(docs_with_targets: DataFrame, seed: int) -> DataFrame:
    """Add `copies`: one per full epoch of the source, plus one for a random sample of its documents.

    The sample is the prefix of a seeded ordering that comes closest to the target. Sampling each
    document independently would deviate much further from the target.
    """
    random_key = F.xxhash64(F.lit(seed), "doc_id")
    n_chunks = F.ceil(F.col("n_documents") / _DOCUMENTS_PER_CHUNK)
    chunk = F.floor((random_key / 2.0**64 + 0.5) * n_chunks)
    cumulative = with_running_sums(
        docs_with_targets,
        ["source"],
        [random_key, "doc_id"],
        chunk,
        {"size": F.col("size")},
    )
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    has_extra_copy = F.col("running_size") - F.col("size") / 2 < remainder
    return cumulative.withColumn(
        "copies", (full_epochs + has_extra_copy.cast("int")).cast("int")
    )


def plan_mixture(
    docs: DataFrame,
    weight_fn: WeightFunction,
    epochs: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each distinct document in a mixture weighted by `source`.

    Sizes are word counts. The result has `doc_id`, `size`, `source_size`, the source's `target`
    (see `with_targets`), `taken` (`size * copies`), `copies`, and `source`. Each source is within
    half a document of its target, and no document has more than `ceil(max_epochs)` copies.

    Null is treated as a regular source, and a source with no words gets no copies. The result
    depends on the seed and the rows, but not on their order or partitioning.
    """
    if epochs < 0 or max_epochs < 0:
        raise ValueError("epochs and max_epochs cannot be negative")
    word_count = (
        F.regexp_count(null_to_empty("text"), F.lit(WORD)).cast("bigint").alias("size")
    )
    distinct_docs = deduplicate_by_doc_id(docs.select("doc_id", "text", "source"))
    doc_sizes = checkpoint_to_scratch(
        distinct_docs.select("doc_id", "source", word_count), "sizes"
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    targets = with_targets(
        checkpoint_to_scratch(weight_fn(sources), "weights"), epochs, max_epochs
    )
    docs_with_targets = doc_sizes.join(
        targets.withColumnRenamed("source", "name"), F.expr("source <=> name")
    )
    return _with_copies(docs_with_targets, seed).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )
