"""Weighted source mixing implemented with DataFrame operations only.

Capped water-filling allocates a target word count to each source. Every document in a source is repeated for a whole
number of epochs, and those with the lowest seeded hashes get one extra copy. The hash threshold is computed from
histograms, so the result closely matches the target without sorting or collecting any source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trug.llm.columns import temp_column_name
from trug.llm.training import SAMPLING_HASH_BITS, draw
from trug.llm.words import WORD_PATTERN
from trug.operators.ordering import with_sorted_index
from trug.operators.skew import Spread
from trug.workspace import materialize_as_parquet

# Number of threshold bits resolved per histogram pass.
HISTOGRAM_BITS = 12


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.array(
        F.col("source").isNull().cast("string"),
        F.coalesce(F.col("source").cast("string"), F.lit("")),
    )


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` (word count). This is the only scan of the text column."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    return materialize_as_parquet(
        documents.select("doc_id", "source", size.alias("size"))
    )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    ranked, _ = with_sorted_index(
        documents.select("source").distinct(),
        [F.col("source").asc_nulls_last()],
        "rank",
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source",
        F.get(weights, (F.col("rank") % len(cycle)).cast("int")).alias("weight"),
    )


def allocate_targets(
    sources: DataFrame, size_ratio: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column that allocates ``size_ratio`` times the total size across sources by weight.

    ``sources`` should be materialized and have ``source_size`` and ``weight`` columns. Targets are capped at
    ``max_epochs`` times the source size, and the excess is redistributed by weight until no more sources reach their
    cap. If all sources are capped, the mix is smaller than requested.
    """
    cap = max_epochs * F.col("source_size").cast("double")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (size_ratio * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level * (1 + 1e-14):
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


@dataclass(frozen=True)
class Mix:
    """A sampling plan. ``sources`` has ``source``, ``source_size``, ``target``, integer ``epochs`` and ``cut_off``.

    Each document is sampled ``epochs`` times, plus once more if its hash under ``seed`` is below ``cut_off``.
    Documents whose source is not in the plan are dropped.
    """

    sources: DataFrame
    seed: int
    spread: Spread

    def with_copies(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``copies``, along with the ``source_size`` and ``target`` of each document's source."""
        joined, plan_col = self._joined(documents)
        new_cols = {
            "copies": self._copies(plan_col),
            **{name: F.col(plan_col)[name] for name in ("source_size", "target")},
        }
        return joined.withColumns(new_cols).drop(plan_col)

    def sample(self, documents: DataFrame) -> DataFrame:
        """Return the mixed dataset, with each row of ``documents`` repeated according to its copy count."""
        (joined, plan_col), copy_col = self._joined(documents), temp_column_name()
        return joined.withColumn(
            copy_col, F.explode(F.array_repeat(F.lit(0), self._copies(plan_col)))
        ).drop(plan_col, copy_col)

    def epoch(self, documents: DataFrame, epoch_index: int) -> DataFrame:
        """Return the rows with more than ``epoch_index`` copies, once each.

        The union of all epochs, starting at 0, equals :meth:`sample`. Each epoch costs a scan, but no shuffle is
        needed to separate the copies of a document.
        """
        joined, plan_col = self._joined(documents)
        return joined.filter(self._copies(plan_col) > epoch_index).drop(plan_col)

    def _copies(self, plan_col: str) -> Column:
        return (
            F.col(plan_col)["epochs"]
            + (draw(self.seed) < F.col(plan_col)["cut_off"]).cast("int")
        ).cast("int")

    def _joined(self, documents: DataFrame) -> tuple[DataFrame, str]:
        """Join each document to its source's plan as a struct column. Spark broadcasts the plans if they are small."""
        (key_col,), plan_col = self.spread.keys, temp_column_name()
        plans = self.sources.select(
            _source_key().alias(key_col), F.struct("*").alias(plan_col)
        )
        return (
            self.spread.join(documents.withColumn(key_col, _source_key()), plans).drop(
                key_col
            ),
            plan_col,
        )

    def refined(self, sizes: DataFrame, step: int) -> "Mix":
        """Raise each ``cut_off`` by the largest multiple of ``step`` within its source's ``missing`` word budget.

        When ``step`` is 1, round to the nearest achievable word count.
        """
        joined, plan_col = self._joined(sizes)
        size = F.col("size")
        preceding_size = F.col("before")
        remaining = F.col("missing")
        bucket = F.floor((draw(self.seed) - F.col(plan_col)["cut_off"]) / step).alias(
            "bucket"
        )
        histogram = (
            joined.select(
                _source_key().alias("key"), f"{plan_col}.missing", bucket, size
            )
            .filter(F.col("bucket").between(0, 2**HISTOGRAM_BITS - 1) & (remaining > 0))
            .groupBy("key", remaining, "bucket")
            .agg(F.sum(size).alias("size"))
            .withColumn(
                "before",
                F.sum(size).over(Window.partitionBy("key").orderBy("bucket")) - size,
            )
        )
        within_budget = preceding_size + size * (0.5 if step == 1 else 1.0) <= remaining
        steps = F.min(
            F.when(within_budget, 2**HISTOGRAM_BITS).otherwise(F.col("bucket"))
        )
        increments = histogram.groupBy("key").agg(
            steps.alias("steps"), F.sum(F.when(within_budget, size)).alias("words")
        )
        cut_off = F.col("cut_off") + step * F.zeroifnull("steps")
        updates = {"cut_off": cut_off, "missing": remaining - F.zeroifnull("words")}
        sources = (
            self.sources.withColumn("key", _source_key())
            .join(increments, "key", "left")
            .withColumns(updates)
        )
        return Mix(
            materialize_as_parquet(sources.select(self.sources.columns)),
            self.seed,
            self.spread,
        )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``size_ratio`` times the total word count in ``sizes`` (see :func:`compute_document_sizes`).

    ``weights`` has ``source`` and ``weight`` columns; sources without a positive weight are not sampled. A source's
    sampled word count differs from its target by at most half the size of the documents sharing one hash value,
    usually half a document. The plan depends only on the rows and the seed, not on row order or partitioning.

    Null is treated as a separate source, and null or empty text has size 0. Rows with the same ``doc_id``, including
    null, are all counted and get the same number of copies. Empty input yields an empty mix. Other columns are ignored.
    """
    if size_ratio < 0 or max_epochs < 0:
        raise ValueError(
            f"share and max_epochs must not be negative, got {size_ratio} and {max_epochs}"
        )
    weights = weights.groupBy(_source_key().alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("key", _source_key())
    )
    weighted = totals.join(weights, "key", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    targets = allocate_targets(
        materialize_as_parquet(weighted.drop("key")), size_ratio, max_epochs
    )

    epochs = F.coalesce(
        F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)
    )
    remaining = F.col("target") - epochs * F.col("source_size")
    sources = targets.withColumns(
        {"epochs": epochs, "missing": remaining, "cut_off": F.lit(0)}
    )
    key_col = temp_column_name()
    mix = Mix(
        sources,
        seed,
        Spread.of(
            sizes.select(_source_key().alias(key_col)), [key_col], salt_by=["doc_id"]
        ),
    )
    for unresolved_bits in reversed(range(0, SAMPLING_HASH_BITS, HISTOGRAM_BITS)):
        mix = mix.refined(sizes, 2**unresolved_bits)
    return mix
