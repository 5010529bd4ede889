"""Streaming jobs that build basket tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trug.functions.baskets import parse_basket_items, parse_basket_name
from trug.sources.store import upsert_table
from trug.streaming.job import StreamJob, deduplicate_stream


class BasketIngest(StreamJob):
    """Parses lines (``file_name``, ``byte_offset``, ``line_text``) and appends each exactly once to a basket table.

    A basket's ``items`` are deduplicated, preserving the order of first occurrence.
    """

    SCHEMA = "file_name string, byte_offset bigint, name string, items array<string>"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        name = parse_basket_name("line_text")
        items = F.array_distinct(parse_basket_items("line_text"))
        baskets_df = stream_df.select(
            "file_name", "byte_offset", name.alias("name"), items.alias("items")
        )
        return baskets_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/baskets"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/baskets")


class BasketAssembly(StreamJob):
    """Aggregates records (``record_id``, ``name``, ``item``, ``seen_at``) into one basket per name.

    Records may be redelivered or arbitrarily late. Each batch upserts only the baskets that it changed, with
    columns ``name``, sorted ``items``, the ``records`` count, ``first_seen`` and ``last_seen``.
    """

    large_state = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._baskets = upsert_table(spark, f"{folder}/baskets", "name")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        records_df = stream_df.filter(F.col("name").isNotNull()).select(
            "record_id", "name", "item", "seen_at"
        )
        baskets_df = (
            deduplicate_stream(records_df, "record_id")
            .groupBy("name")
            .agg(
                F.sort_array(F.collect_set("item")).alias("items"),
                F.count("*").alias("records"),
                F.min("seen_at").alias("first_seen"),
                F.max("seen_at").alias("last_seen"),
            )
        )
        return baskets_df.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        if self._baskets.log.has(batch_id):
            # The batch is already committed, but it must still be evaluated for Spark to update its state store.
            updates_df.write.format("noop").mode("append").save()
        else:
            self._baskets.merge(updates_df, batch_id)

    def result(self) -> DataFrame:
        return self._baskets.read()
