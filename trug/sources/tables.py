"""Schemas and reader for the input tables, each stored as a Parquet file or directory ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "plant_lines": "file_name string, byte_offset bigint, line_text string",
    "plant_baskets": "basket_id bigint, plant string, states array<string>",
    "basket_revisions": (
        "revision_id bigint, basket_id bigint, withdrawn boolean, plant string, states array<string>, "
        "revised_at timestamp, received_at timestamp"
    ),
    "basket_uploads": "upload_id bigint, text_encoding string, file_bytes binary",
    "sightings": (
        "sighting_id bigint, plant string, state_code string, site_id bigint, "
        "seen_at timestamp, received_at timestamp"
    ),
    "survey_sites": "site_id bigint, state_code string, habitat string",
    "membership_probes": "probe_id bigint, plant string, state_code string",
    "distance_probes": "probe_id bigint, state_a string, state_b string",
    "range_probes": "probe_id bigint, states array<string>",
    "state_list": "state_code string, list_pos bigint",
    "state_names": "state_code string, state_name string, zone_name string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_returnflag string",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "customer": "c_custkey bigint, c_nationkey bigint",
    "nation": "n_nationkey bigint, n_name string",
    "part": "p_partkey bigint, p_brand string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
