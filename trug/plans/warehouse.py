"""Market basket analysis on data warehouse order tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trug.operators.gathering import group_records
from trug.operators.mining.rules import top_n_by_length, mine_rules
from trug.operators.skew import salted_join
from trug.sources.tables import read_table


def order_brand_rules(
    spark: SparkSession, sf_dir: str, support: float = 0.003, confidence: float = 0.15
) -> DataFrame:
    """Mine association rules between brands in an order. Orders with no known brand still count towards the total."""
    line_items = read_table(spark, sf_dir, "lineitem").selectExpr(
        "l_orderkey AS id", "l_partkey AS part"
    )
    brands = read_table(spark, sf_dir, "part").selectExpr(
        "p_partkey AS part", "p_brand AS item"
    )
    baskets = group_records(
        salted_join(line_items, brands, ["part"], "left"), brands, support
    )
    rules = mine_rules(baskets, support, confidence)
    return rules.select(
        "antecedent", "consequent", "freq_both", "confidence", "interest"
    )


def returned_part_interests(
    spark: SparkSession,
    sf_dir: str,
    n: int = 15,
    support: float = 0.04,
    confidence: float = 0.3,
) -> DataFrame:
    """Mine rules between customer nations that return the same part; keep the top ``n`` by length, then interest."""
    line_items = read_table(spark, sf_dir, "lineitem").filter(
        F.col("l_returnflag") == "R"
    )
    returns = line_items.selectExpr("l_partkey AS id", "l_orderkey AS order").dropna()
    orders = read_table(spark, sf_dir, "orders").toDF("order", "customer")
    customers = read_table(spark, sf_dir, "customer").toDF("customer", "nation")
    nations = read_table(spark, sf_dir, "nation").toDF("nation", "item")
    order_nations = salted_join(orders, customers.join(nations, "nation"), ["customer"])
    baskets = group_records(
        salted_join(returns, order_nations, ["order"]), nations, support
    )
    rules = mine_rules(baskets, support, confidence)
    rule_metrics = rules.selectExpr(
        "antecedent", "consequent", "confidence", "freq_consequent AS freq", "interest"
    )
    return top_n_by_length(rule_metrics, ["antecedent", "consequent"], "interest", n)
