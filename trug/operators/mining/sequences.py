"""Sequential pattern mining: find items that occur in the same time order across many event sequences.

A sequence contains a pattern if and only if it has an earliest match, so extending the pattern only requires that
match's end time (pseudo-projection; Pei et al., 2001). Patterns grow one item at a time. An item extends a match if its
last event is after the match's end, so all extensions are counted without being materialized, and new end times are
computed from later events only for the frequent ones. Sequences are never collected, and patterns stay in Spark.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trug.arguments import check_fraction
from trug.functions.measures import share
from trug.operators.mining.strata import min_count
from trug.operators.skew import Spread, salted_join
from trug.operators.summaries import cached
from trug.workspace import checkpointed_by, release, materialize_as_parquet


def _extend_patterns(
    end_times: DataFrame, patterns: DataFrame, events_by_id: DataFrame, spread: Spread
) -> DataFrame:
    """Compute match end times for ``patterns``; each appends item ``code`` to a ``parent`` in ``end_times``."""
    steps = patterns.select("parent", "code", "number")
    events = events_by_id.join(steps, "code", "left_semi")
    end_times = end_times.join(steps, "parent", "left_semi")
    later_events = spread.join(events, end_times).filter(F.col("time") > F.col("end"))
    matches = salted_join(later_events, steps, ["parent", "code"], known_size=True)
    return checkpointed_by(
        matches.groupBy("id", F.col("number").alias("parent")).agg(
            F.min("time").alias("end")
        ),
        "id",
    )


def frequent_sequences(events: DataFrame, support: float) -> DataFrame:
    """Return each ``pattern`` that meets the minimum ``support`` in ``events`` (sequence ``id``, ``item``, ``time``).

    A sequence contains a pattern if the pattern's items occur at strictly increasing times. Events with a null are
    dropped. Patterns can have any length and may repeat items; ``freq`` and ``support`` count each sequence once.
    """
    check_fraction("support", support)
    events = events.select("id", "item", "time").dropna()
    # The rollup's grand total row (null item) gives the number of sequences without a second scan.
    item_counts = materialize_as_parquet(
        events.rollup("item").agg(F.count_distinct("id").alias("freq"))
    )
    total = item_counts.filter("item IS NULL").agg(F.max("freq")).first()[0] or 0
    is_frequent = F.col("freq") >= min_count(support, total)
    row_id = F.monotonically_increasing_id().alias("number")

    items = materialize_as_parquet(
        item_counts.dropna().filter(is_frequent).select("item", "freq", row_id)
    )
    codes = items.select("item", F.col("number").alias("code"))
    encoded = materialize_as_parquet(
        salted_join(events, codes, ["item"], known_size=True).drop("item").distinct()
    )
    levels = [items.select(F.array("item").alias("pattern"), "freq", "number")]

    spread = Spread.of(encoded, ["id"])
    with cached(spread.arranged(encoded)) as events_by_id:
        # Materialize the cache; Spark does not know its partitioning until then.
        events_by_id.count()
        time_ranges = events_by_id.groupBy("id", "code").agg(
            F.min("time").alias("end"), F.max("time").alias("last")
        )
        time_ranges = checkpointed_by(time_ranges, "id")
        end_times, last_times = time_ranges.selectExpr(
            "id", "code AS parent", "end"
        ), time_ranges.drop("end")
        while True:
            candidates = end_times.join(last_times, "id").filter(
                F.col("last") > F.col("end")
            )
            extended = (
                candidates.groupBy("parent", "code")
                .agg(F.count("*").alias("freq"))
                .filter(is_frequent)
            )
            extended = extended.join(
                levels[-1].selectExpr("number AS parent", "pattern"), "parent"
            ).join(codes, "code")
            pattern = F.array_append("pattern", F.col("item")).alias("pattern")
            levels.append(
                materialize_as_parquet(
                    extended.select(pattern, "freq", row_id, "parent", "code")
                )
            )
            if levels[-1].isEmpty():
                break
            previous_end_times, end_times = end_times, _extend_patterns(
                end_times, levels[-1], events_by_id, spread
            )
            release(previous_end_times)
    release(end_times, time_ranges, encoded, item_counts)
    patterns = reduce(
        DataFrame.union, [level.select("pattern", "freq") for level in levels]
    )
    return patterns.withColumn("support", share("freq", total))
