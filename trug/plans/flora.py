"""Readers that map the flora tables to the operator schemas, and shared query settings."""

from pyspark.sql import DataFrame, SparkSession

from trug.functions.baskets import parse_basket_items, parse_basket_name
from trug.operators.clustering.sparse import SparseVectors
from trug.operators.summaries import collect_bounded
from trug.operators.vectors import MAX_LISTED_POINTS, ItemVectors, collect_points
from trug.sources.basket_files import restore_files
from trug.sources.tables import read_table
from trug.workspace import new_scratch_path

SUPPORT = 0.1
CONFIDENCE = 0.3
REPORT_ROWS = 15
NUM_CLUSTERS = 10
SEED = 123

# Maps operator column names to flora column names.
FLORA_COLUMN_NAMES = {
    "name": "plant",
    "items": "states",
    "item": "state_code",
    "point": "state_code",
    "point_a": "state_a",
    "point_b": "state_b",
}


def rename_to_flora_columns(df: DataFrame, **overrides: str) -> DataFrame:
    """Rename operator columns using ``FLORA_COLUMN_NAMES`` merged with ``overrides``."""
    column_mapping = FLORA_COLUMN_NAMES | overrides
    return df.toDF(*[column_mapping.get(column, column) for column in df.columns])


def baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the newer edition's baskets as ``basket_id``, ``name`` and ``items``."""
    return read_table(spark, sf_dir, "plant_baskets").toDF("basket_id", "name", "items")


def read_older_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the older edition's archived lines into ``file_name``, ``byte_offset``, ``name`` and ``items``."""
    name = parse_basket_name("line_text").alias("name")
    items = parse_basket_items("line_text").alias("items")
    return read_table(spark, sf_dir, "plant_lines").select(
        "file_name", "byte_offset", name, items
    )


def restore_basket_files(spark: SparkSession, sf_dir: str) -> str:
    """Restore the older edition's original text files and return their directory."""
    output_dir = new_scratch_path(spark, "basket-files")
    restore_files(read_table(spark, sf_dir, "plant_lines"), output_dir)
    return output_dir


def revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the change feed for :func:`baskets`."""
    return read_table(spark, sf_dir, "basket_revisions").withColumnsRenamed(
        {"plant": "name", "states": "items"}
    )


def ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the state lists used for lookups and recommendations as ``probe_id`` and ``items``."""
    return read_table(spark, sf_dir, "range_probes").toDF("probe_id", "items")


def sightings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read sightings as records of a plant (``name``) in a state (``item``)."""
    column_mapping = {"sighting_id": "record_id", "plant": "name", "state_code": "item"}
    return read_table(spark, sf_dir, "sightings").withColumnsRenamed(column_mapping)


def read_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the registered survey sites as ``id`` and ``habitat``."""
    return read_table(spark, sf_dir, "survey_sites").selectExpr(
        "site_id AS id", "habitat"
    )


def read_site_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read sightings as pairs of site (``id``) and plant (``item``)."""
    return read_table(spark, sf_dir, "sightings").selectExpr(
        "site_id AS id", "plant AS item"
    )


def build_site_vectors(spark: SparkSession, sf_dir: str) -> SparseVectors:
    """Build a binary vector for each site, with one dimension per plant."""
    return SparseVectors.from_records(
        read_sites(spark, sf_dir), read_site_records(spark, sf_dir)
    )


def states(spark: SparkSession, sf_dir: str) -> list[str]:
    """Return the state codes in ``state_list``, ordered by ``list_pos``."""
    return collect_points(
        read_table(spark, sf_dir, "state_list"), "state_code", "list_pos"
    )


def get_zone_by_state(spark: SparkSession, sf_dir: str) -> dict[str, str | None]:
    """Map each state code in ``state_names`` to its zone."""
    state_names = collect_bounded(
        read_table(spark, sf_dir, "state_names"), MAX_LISTED_POINTS, "named states"
    )
    return dict(
        zip(state_names["state_code"].to_pylist(), state_names["zone_name"].to_pylist())
    )


def get_states_by_zone(spark: SparkSession, sf_dir: str) -> dict[str, list[str]]:
    """Map each zone to its state codes, with zones in ascending order."""
    zone_by_state = get_zone_by_state(spark, sf_dir)
    zone_names = sorted({*zone_by_state.values()} - {None})
    return {
        zone: [state for state in zone_by_state if zone_by_state[state] == zone]
        for zone in zone_names
    }


def vectors(spark: SparkSession, sf_dir: str) -> ItemVectors:
    """Build a binary vector for each state in ``state_list``, with one dimension per plant in the newer edition."""
    return ItemVectors.from_baskets(baskets(spark, sf_dir), states(spark, sf_dir))
