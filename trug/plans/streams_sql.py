"""DuckDB SQL queries that reproduce the final results of :mod:`trug.plans.streams`."""

from trug.plans.flora_sql import (
    RULE_APPLIES,
    NEWER_BASKETS,
    OLDER_BASKETS,
    RANGE_PROBES,
    REVISED_BASKETS,
    rules,
    state_pairs_cte,
)

STREAM_BASKET_INGEST = f"""
    SELECT file_name, byte_offset, plant,
           list_filter(items, lambda state, place: list_position(items, state) = place) AS states
    FROM ({OLDER_BASKETS})"""

STREAM_PAIR_RULES = f"""{rules(NEWER_BASKETS, 0.1, 0.3)}
    SELECT antecedent[1] AS antecedent, consequent[1] AS consequent, freq_both, confidence, interest
    FROM rules WHERE len(rules.antecedent) = 1"""

STREAM_PLANT_RANGES = """
    SELECT plant, list_sort(list_distinct(list(state_code))) AS states, count(DISTINCT sighting_id) AS sighting_count,
           min(seen_at) AS first_seen, max(seen_at) AS last_seen
    FROM sightings WHERE plant IS NOT NULL GROUP BY plant"""

STREAM_REVISED_SUPPORT = f"""
    WITH revised AS ({REVISED_BASKETS})
    SELECT state_code, count(*) AS freq, count(*) / (SELECT count(*) FROM revised) AS support
    FROM (SELECT unnest(list_distinct(states)) AS state_code FROM revised) GROUP BY state_code"""

STREAM_STATE_DISTANCES = f"""{state_pairs_cte("SELECT plant, [state_code] AS items FROM sightings")}
    SELECT state_a, state_b, shared, dist2 FROM pairs WHERE state_a < state_b"""

STREAM_MONTHLY_SUPPORT = """
    WITH timely AS (
        SELECT strftime(make_timestamp(epoch_us(seen_at)), '%Y-%m') AS seen_month, plant, state_code FROM sightings
        WHERE plant IS NOT NULL AND state_code IS NOT NULL
          AND epoch_us(received_at) - epoch_us(seen_at) <= 720 * 3600 * 1000000::BIGINT),
    months AS (SELECT seen_month, count(DISTINCT plant) AS baskets FROM timely GROUP BY seen_month)
    SELECT seen_month, state_code, count(DISTINCT plant) AS freq, baskets, count(DISTINCT plant) / baskets AS support
    FROM timely JOIN months USING (seen_month) GROUP BY seen_month, state_code, baskets"""

STREAM_RULE_PREDICTIONS = f"""{rules(NEWER_BASKETS, 0.1, 0.3)}
    SELECT id AS probe_id, list_sort(list_distinct(list(consequent[1]))) AS predicted,
           count(consequent) AS rules_applied
    FROM ({RANGE_PROBES}) AS basket LEFT JOIN rules ON {RULE_APPLIES} GROUP BY id"""
