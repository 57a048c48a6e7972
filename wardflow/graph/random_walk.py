"""Random walk with restart (personalised PageRank) on the patient-code graph.

At each step, every vertex distributes its damped mass evenly among its neighbours, and the sources
receive the restart mass. With mass normalised by degree, a vertex's incoming value is simply the
mean of its neighbours' values. The graph is bipartite, so each iteration advances two steps and
keeps state only for the codes: `wave`, the current term of the power series (the normalised mass
that left the sources a given number of steps ago), and `total`, the running sum of all terms.

The edges stay partitioned by patient throughout. Only the state is broadcast or shuffled, and
contributions to frequent codes are aggregated map-side.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.graph.code_sets import CodeSets
from wardflow.session import spread
from wardflow.sources.workspace import materialize, delete_scratch_tables

RESTART_PROBABILITY = 0.15
MAX_BROADCAST_CODES = 1_000_000
_DOUBLE_STEPS_PER_CHECKPOINT = 2


@dataclass(frozen=True)
class _RandomWalk:
    """A walk over `links`: one row per patient and `token`, with its share of the `restart` mass."""

    links: DataFrame
    damping: float
    few_codes: bool

    def _with_state(self, state: DataFrame) -> DataFrame:
        return self.links.join(
            F.broadcast(state) if self.few_codes else state, "token", "left"
        )

    def first_wave(self) -> DataFrame:
        first_term = F.avg("restart") * self.damping
        return self.links.groupBy("token").agg(
            first_term.alias("wave"), first_term.alias("total")
        )

    def advance(self, state: DataFrame, num_iterations: int) -> DataFrame:
        """Run two-step iterations and materialize the state. `earlier_wave` is the previous term."""
        previous_state = state
        for _ in range(num_iterations):
            state = (
                self._with_state(state)
                .selectExpr(
                    "*", "avg(wave) OVER (PARTITION BY subject_id) AS at_patient"
                )
                .groupBy("token")
                .agg(
                    F.expr(f"avg(at_patient) * {self.damping**2!r}D AS wave"),
                    F.expr("max(wave) AS earlier_wave"),
                    F.expr("max(total) AS earlier_total"),
                )
                .selectExpr(
                    "token", "wave", "earlier_wave", "earlier_total + wave AS total"
                )
            )
        state = materialize(state, "walk")
        delete_scratch_tables(previous_state)
        return state

    def scores(self, state: DataFrame, extra_waves: float) -> DataFrame:
        """Compute each patient's score, adding the last term `extra_waves` more times."""
        incoming_mass = self.damping * (F.col("total") + extra_waves * F.col("wave"))
        score = F.sum(F.col("restart") + incoming_mass).alias("score")
        return materialize(
            self._with_state(state).groupBy("subject_id").agg(score), "walk-scores"
        )


@contextmanager
def _prepare_walk(
    codes: CodeSets, sources: DataFrame, restart: float
) -> Iterator[_RandomWalk]:
    if not 0 < restart < 1:
        raise ValueError("restart must lie strictly between 0 and 1")
    matched_sources = materialize(
        codes.sets.join(sources, "subject_id", "left_semi").select("subject_id"),
        "sources",
    )
    restart_masses = matched_sources.withColumn(
        "mass", F.lit(restart / max(1, matched_sources.count()))
    )
    edges = (
        spread(codes.sets, "subject_id")
        .join(restart_masses, "subject_id", "left")
        .sortWithinPartitions("subject_id")
        .selectExpr(
            "subject_id",
            "coalesce(mass, 0) / size(tokens) AS restart",
            "explode(tokens) AS token",
        )
        .persist()
    )
    try:
        yield _RandomWalk(
            edges, 1 - restart, codes.vocabulary.count() <= MAX_BROADCAST_CODES
        )
    finally:
        edges.unpersist()


def walk_scores(
    codes: CodeSets,
    sources: DataFrame,
    steps: int = 10,
    restart: float = RESTART_PROBABILITY,
) -> DataFrame:
    """Return each linked patient's `score` after `steps` steps, from unit mass on the sources."""
    if steps < 2:
        raise ValueError("A walk needs two steps to reach another patient")
    with _prepare_walk(codes, sources, restart) as walk:
        state, num_iterations = walk.first_wave(), steps // 2 - 1
        for start in range(0, num_iterations, _DOUBLE_STEPS_PER_CHECKPOINT):
            state = walk.advance(
                state, min(_DOUBLE_STEPS_PER_CHECKPOINT, num_iterations - start)
            )
        # For an even step count, the last term comes from the initial unit mass, not a restart.
        return walk.scores(state, extra_waves=0 if steps % 2 else 1 / restart - 1)


def _geometric_tail_sum(decay: float) -> float:
    """Sum the tail of a geometric series with ratio `decay`, as a multiple of the current term."""
    return decay / (1 - decay) if decay < 1 else inf


def _error_bound(state: DataFrame, extra_waves: float) -> float:
    """Bound the relative error of any score if the walk stops now and adds `extra_waves` terms.

    If the last term's decay ratio is between `min_decay` and `max_decay` at every code, so are all
    later ratios, because steps only average. The tail is thus bounded by two geometric series.
    """
    min_decay, max_decay, weight = (
        state.filter("wave > 0")
        .selectExpr("*", "coalesce(try_divide(wave, earlier_wave), 1) AS decay")
        .selectExpr("min(decay)", "max(decay)", "max(wave / total)")
        .first()
    )
    if weight is None:
        return 0.0
    return weight * max(
        _geometric_tail_sum(max_decay) - extra_waves,
        extra_waves - _geometric_tail_sum(min_decay),
    )


def compute_stationary_scores(
    codes: CodeSets,
    sources: DataFrame,
    restart: float = RESTART_PROBABILITY,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Compute each linked patient's stationary `score` to within a relative `tolerance`.

    The decay ratio converges across codes long before the terms become negligible. Iteration stops
    at that point, and the remaining terms are added in closed form as a geometric series.
    """
    with _prepare_walk(codes, sources, restart) as walk:
        extra_waves = _geometric_tail_sum(walk.damping**2)
        state = walk.advance(walk.first_wave(), _DOUBLE_STEPS_PER_CHECKPOINT)
        while _error_bound(state, extra_waves) > tolerance:
            state = walk.advance(state, _DOUBLE_STEPS_PER_CHECKPOINT)
        return walk.scores(state, extra_waves)
