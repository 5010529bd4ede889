"""Count each basket's exact and near duplicates without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trug.functions.arrays import num_words_for_bits
from trug.functions.bits import items_to_bitset, single_bit_word, bitset_words
from trug.operators.skew import salted_join
from trug.workspace import checkpointed

NO_FLIP = -1


def count_neighbours(baskets: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Replace ``items`` with ``at_0``, ``at_1`` and ``at_2``: counts of other baskets at each Hamming distance.

    Baskets are encoded as bitsets over ``vocabulary`` and deduplicated. Each distinct vector emits one probe
    key per single-bit flip, and basket counts are summed per key. Probes that match a vector itself come from
    its neighbours at distance 1. Neighbours at distance 2 share exactly two probe keys, so their sum is halved.
    The cost is linear in the number of distinct vectors, and each key gets at most one flipped probe per item.
    """
    num_bits = len(vocabulary)
    word_cols = [f"_word{i}" for i in range(num_words_for_bits(num_bits))]
    other_cols = baskets.drop("items").columns
    encoded_df = baskets.withColumn("items", items_to_bitset("items", vocabulary))
    vectors_df = checkpointed(
        encoded_df.select(*other_cols, *bitset_words("items", num_bits)).toDF(
            *other_cols, *word_cols
        )
    )
    distinct_df = vectors_df.groupBy(*word_cols).agg(F.count("*").alias("copies"))

    flipped = {
        word: F.col(word).bitwiseXOR(single_bit_word(F.col("flip"), i))
        for i, word in enumerate(word_cols)
    }
    is_unflipped = F.col("flip") == NO_FLIP
    probe_weight = F.when(is_unflipped, 0).otherwise(F.col("copies"))
    probes_df = (
        # The explode multiplies the row count, so repartition across all cores even if there are few vectors.
        distinct_df.repartition(baskets.sparkSession.sparkContext.defaultParallelism)
        .withColumn("flip", F.explode(F.sequence(F.lit(NO_FLIP), F.lit(num_bits - 1))))
        .withColumns(flipped)
        .withColumn(
            "met",
            F.sum(probe_weight).over(Window.partitionBy(*word_cols)) - probe_weight,
        )
    )
    counts_df = (
        probes_df.filter(is_unflipped | (F.col("met") > 0))
        .withColumns(flipped)
        .groupBy(*word_cols)
        .agg(
            (F.max("copies") - 1).alias("at_0"),
            F.sum(F.when(is_unflipped, F.col("met"))).alias("at_1"),
            F.shiftright(
                F.sum(F.when(is_unflipped, 0).otherwise(F.col("met"))), 1
            ).alias("at_2"),
        )
    )
    return salted_join(vectors_df, counts_df, word_cols).drop(*word_cols)
