"""DuckDB SQL equivalents of the queries in :mod:`trug.plans.itemsets`."""

from trug.plans.flora_sql import (
    NEWER_BASKETS,
    RANGE_PROBES,
    REVISED_BASKETS,
    SITE_BASKETS,
    itemsets_cte,
    rules,
)

FREQUENT_ITEMSETS = (
    f"{itemsets_cte(NEWER_BASKETS, 0.1)} SELECT items, freq FROM itemsets"
)

CLOSED_AND_MAXIMAL_ITEMSETS = f"""{itemsets_cte(NEWER_BASKETS, 0.1)}
    SELECT own.items, own.freq, count(larger.freq) = 0 AS maximal
    FROM itemsets AS own
    LEFT JOIN itemsets AS larger ON len(larger.items) > len(own.items) AND list_has_all(larger.items, own.items)
    GROUP BY own.items, own.freq HAVING coalesce(max(larger.freq), 0) < own.freq"""

THRESHOLD_SWEEP = f"""{rules(NEWER_BASKETS, 0.08, 0.3)}
    SELECT s AS support_percent, c AS confidence_percent,
           (SELECT count(*) FROM itemsets WHERE freq * 100 >= s * total) AS itemsets,
           (SELECT coalesce(max(len(items)), 0)::INT FROM itemsets WHERE freq * 100 >= s * total) AS largest,
           (SELECT count(*) FROM rules
            WHERE freq_both * 100 >= s * total AND freq_both * 100 >= c * freq_antecedent) AS rules
    FROM (SELECT s, unnest([30, 60, 90]) AS c FROM (SELECT unnest([8, 10, 12, 15]) AS s))"""

ITEMSET_SUPPORT_LOOKUP = f"""
    SELECT probe.id AS probe_id, count(basket.id) AS freq,
           count(basket.id) / nullif((SELECT count(*) FROM plant_baskets), 0) AS support
    FROM ({RANGE_PROBES}) AS probe LEFT JOIN ({NEWER_BASKETS}) AS basket ON list_has_all(basket.items, probe.items)
    GROUP BY probe.id"""

_BOTH_VERSIONS = f"""
    SELECT 'before' AS version, basket_id AS id, states AS items FROM plant_baskets
    UNION ALL SELECT 'after', basket_id, states FROM ({REVISED_BASKETS})"""

ITEMSETS_AFTER_REVISIONS = f"""{itemsets_cte(_BOTH_VERSIONS, 0.1, part="version")},
    either AS (SELECT items, CASE WHEN count(*) = 2 THEN 'kept' WHEN min(part) = 'after' THEN 'gained'
                                  ELSE 'lost' END AS change
               FROM itemsets GROUP BY items)
    SELECT either.items, count(*) FILTER (part = 'before') AS freq_before,
           count(*) FILTER (part = 'after') AS freq_after, change
    FROM either JOIN baskets ON list_has_all(baskets.items, either.items) GROUP BY either.items, change"""

HABITAT_ITEMSETS = f"""{itemsets_cte(SITE_BASKETS, 0.2, part="habitat", floor=5)}
    SELECT part AS habitat, items, freq, total AS sites FROM itemsets"""

SITE_PLANT_SEQUENCES = """
    WITH RECURSIVE
    seen AS MATERIALIZED (
        SELECT DISTINCT site_id, plant, seen_at FROM sightings
        WHERE site_id IS NOT NULL AND plant IS NOT NULL AND seen_at IS NOT NULL),
    sites AS MATERIALIZED (SELECT count(DISTINCT site_id) AS total FROM seen),
    grown(pattern, holders) AS (
        SELECT [plant], list({site_id: site_id, ends: ends})
        FROM (SELECT plant, site_id, min(seen_at) AS ends FROM seen GROUP BY ALL)
        GROUP BY plant HAVING 20 * count(*) >= (SELECT total FROM sites)
        UNION ALL
        SELECT list_append(pattern, plant), list({site_id: site_id, ends: ends})
        FROM (SELECT pattern, plant, site_id, min(seen_at) AS ends
              FROM (SELECT pattern, unnest(holders) AS holder FROM grown)
              JOIN seen ON site_id = holder.site_id AND seen_at > holder.ends GROUP BY ALL)
        GROUP BY pattern, plant HAVING 20 * count(*) >= (SELECT total FROM sites))
    SELECT pattern, len(holders) AS freq, len(holders) / total AS support FROM grown, sites"""
