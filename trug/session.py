"""SparkSession setup for the CLI. Library functions use the caller's session."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints, since long iterative jobs create many.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session() -> SparkSession:
    """Get or create the session. The master, resources and checkpoint directory come from ``spark-submit``."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName("trug").config(map=SPARK_CONF).getOrCreate()
    )
