"""DuckDB SQL equivalents of the queries in :mod:`trug.plans.warehouse`."""

from trug.plans.flora_sql import rules

_ORDER_BRANDS = """
    SELECT l_orderkey AS id, list(p_brand) AS items
    FROM lineitem LEFT JOIN part ON l_partkey = p_partkey GROUP BY l_orderkey"""

ORDER_BRAND_RULES = f"""{rules(_ORDER_BRANDS, 0.003, 0.15)}
    SELECT antecedent, consequent, freq_both, confidence, interest FROM rules"""

_RETURNING_NATIONS = """
    SELECT l_partkey AS id, list(n_name) AS items
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    WHERE l_returnflag = 'R' AND l_partkey IS NOT NULL GROUP BY l_partkey"""

RETURNED_PART_INTERESTS = f"""{rules(_RETURNING_NATIONS, 0.04, 0.3)}
    SELECT row_number() OVER (ORDER BY len(antecedent) DESC, interest DESC, antecedent, consequent)::INT AS rank,
           antecedent, consequent, confidence, freq_consequent AS freq, interest
    FROM rules QUALIFY rank <= 15"""
