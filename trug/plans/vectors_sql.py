"""DuckDB SQL equivalents of the queries in :mod:`trug.plans.vectors`."""

from trug.plans.flora_sql import NEWER_BASKETS, OLDER_BASKETS, state_pairs_cte

VECTOR_DIMENSIONS = f"""
    SELECT plant, row_number() OVER (ORDER BY min(id)) - 1 AS dimension, count(*) AS line_count
    FROM ({OLDER_BASKETS}) GROUP BY plant"""

STATE_VECTORS = f"""{state_pairs_cte(NEWER_BASKETS)}
    SELECT state_code, plant, size AS ones FROM sizes LEFT JOIN ones USING (state_code)"""

STATE_VECTOR_LOOKUP = f"""
    SELECT plant, bool_or(list_contains(items, 'gav'))::INT AS coordinate FROM ({NEWER_BASKETS})
    WHERE plant IS NOT NULL AND 'gav' IN (SELECT state_code FROM state_list) GROUP BY plant"""

STATE_VECTORS_REFRESH = f"""{state_pairs_cte(NEWER_BASKETS)},
    news AS (SELECT state_code, plant FROM sightings EXCEPT SELECT state_code, plant FROM ones)
    SELECT state_code, size AS ones_before, count(plant) AS added, size + count(plant) AS ones_after
    FROM sizes LEFT JOIN news USING (state_code) GROUP BY state_code, size"""

STATE_DISTANCE_MATRIX = f"""{state_pairs_cte(NEWER_BASKETS)}
    SELECT state_a, state_b, shared, dist2,
           row_number() OVER (PARTITION BY state_a ORDER BY dist2, state_b)::INT AS rank
    FROM pairs WHERE state_a <> state_b"""

# Each plant range is encoded as a HUGEINT bitmask, so this supports at most 126 listed states.
RANGE_NEIGHBOURS = """
    WITH listed AS (SELECT state_code, 1::HUGEINT << row_number() OVER (ORDER BY list_pos) AS bit FROM state_list),
    ranges AS (SELECT basket_id, coalesce(sum(bit), 0) AS bits
               FROM plant_baskets LEFT JOIN listed ON list_contains(states, state_code) GROUP BY basket_id),
    kinds AS (SELECT bits, count(*) AS copies FROM ranges GROUP BY bits),
    near AS (SELECT own.bits, bit_count(xor(own.bits, other.bits)) AS gap, other.copies
             FROM kinds AS own JOIN kinds AS other ON bit_count(xor(own.bits, other.bits)) <= 2),
    counts AS (SELECT bits, sum(if(gap = 0, copies - 1, 0))::BIGINT AS at_0,
                      sum(if(gap = 1, copies, 0))::BIGINT AS at_1, sum(if(gap = 2, copies, 0))::BIGINT AS at_2
               FROM near GROUP BY bits)
    SELECT basket_id, at_0, at_1, at_2 FROM ranges JOIN counts USING (bits)"""
