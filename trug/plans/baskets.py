"""Queries that load, validate, export, update and profile the flora baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trug.functions.baskets import parse_basket_name
from trug.jobs import ingest
from trug.operators.baskets import filter_by_item, profile_baskets
from trug.operators.ordering import split_by_arrival
from trug.plans import flora
from trug.plans.flora import rename_to_flora_columns
from trug.sources.models import BasketStore
from trug.sources.tables import read_table
from trug.workspace import new_scratch_path


def basket_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all basket files into a table, using line numbers as ids."""
    files = flora.restore_basket_files(spark, sf_dir)
    return rename_to_flora_columns(
        ingest.load_baskets(spark, files, new_scratch_path(spark, "baskets"))
    )


def basket_load_validated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load valid basket lines, quarantine invalid ones, and return each line's stored validation result."""
    lines_df = read_table(spark, sf_dir, "plant_lines")
    known_states = sorted(
        {*flora.states(spark, sf_dir), *flora.get_zone_by_state(spark, sf_dir)}
    )
    result = ingest.load_validated(
        lines_df,
        known_states,
        new_scratch_path(spark, "load"),
        nouns=("plant", "state"),
    )
    accepted_df = result.accepted.select(
        "file_name", "byte_offset", "name", F.lit("ok").alias("verdict")
    )
    rejected_df = result.quarantine.select(
        "file_name", "byte_offset", parse_basket_name("line_text"), "verdict"
    )
    return rename_to_flora_columns(accepted_df.union(rejected_df))


def upload_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load uploaded files with mixed encodings and line endings, and quarantine those that cannot be decoded."""
    result = ingest.load_uploads(
        read_table(spark, sf_dir, "basket_uploads"), new_scratch_path(spark, "uploads")
    )
    return rename_to_flora_columns(result.accepted)


def basket_lines_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the basket table as text and return each basket's line."""
    exported_df = ingest.export_lines(
        flora.baskets(spark, sf_dir), new_scratch_path(spark, "export")
    )
    return exported_df.select("basket_id", "report_line")


def basket_file_from_sightings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate sightings into basket files sorted by plant, and return each line with its line number."""
    sightings_df = flora.sightings(spark, sf_dir)
    result = ingest.write_basket_files(
        sightings_df, "name", "item", new_scratch_path(spark, "compiled")
    )
    return rename_to_flora_columns(result.accepted, line="line_text")


def basket_revisions_merge(
    spark: SparkSession, sf_dir: str, batches: int = 2
) -> DataFrame:
    """Store the baskets, merge the change feed in batches, and return the resulting table."""
    store = BasketStore(
        new_scratch_path(spark, "baskets"), flora.baskets(spark, sf_dir)
    )
    for batch_df in split_by_arrival(
        flora.revisions(spark, sf_dir), "received_at", batches
    ):
        store.merge(batch_df)
    return rename_to_flora_columns(store.read())


def basket_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the basket count (the denominator for support) and the size statistics that affect a mining run."""
    return rename_to_flora_columns(
        profile_baskets(flora.baskets(spark, sf_dir)), names="plants"
    )


def baskets_with_state(
    spark: SparkSession, sf_dir: str, state: str = "vel"
) -> DataFrame:
    """Return the baskets that contain ``state``."""
    return rename_to_flora_columns(
        filter_by_item(flora.baskets(spark, sf_dir), state).select("basket_id", "name")
    )
