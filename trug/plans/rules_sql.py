"""DuckDB SQL equivalents of the queries in :mod:`trug.plans.rules`."""

from trug.plans.flora_sql import (
    RULE_APPLIES,
    NEWER_BASKETS,
    OLDER_BASKETS,
    RANGE_PROBES,
    SITE_BASKETS,
    recommendations_subquery,
    rules,
    state_pairs_cte,
)

_STATE_RULES = rules(NEWER_BASKETS, 0.1, 0.3)

ASSOCIATION_RULES = (
    f"{_STATE_RULES} SELECT antecedent, consequent, confidence FROM rules"
)

RULE_INTEREST = f"""{_STATE_RULES}
    SELECT antecedent, consequent, confidence, freq_consequent AS freq, interest FROM rules"""

RULE_MEASURES = f"""{_STATE_RULES}
    SELECT antecedent, consequent, b / n AS support, confidence, n * b / (a * c) AS lift,
           if(b < a, (1 - c / n) / (1 - b / a), NULL) AS conviction,
           n * (n * b - a * c) ** 2 / nullif(a * c * (n - a) * (n - c), 0) AS chi_square
    FROM (SELECT *, total::HUGEINT AS n, freq_antecedent AS a, freq_consequent AS c, freq_both AS b FROM rules)"""

PRODUCTIVE_RULES = f"""{_STATE_RULES}
    SELECT rule.antecedent, rule.consequent, rule.confidence,
           greatest(max(simpler.confidence), rule.freq_consequent / rule.total) AS best_simpler
    FROM rules AS rule LEFT JOIN splits AS simpler
      ON simpler.consequent = rule.consequent AND len(simpler.antecedent) < len(rule.antecedent)
     AND list_has_all(rule.antecedent, simpler.antecedent)
    GROUP BY rule.antecedent, rule.consequent, rule.confidence, rule.freq_consequent, rule.total
    HAVING rule.confidence > best_simpler"""

TARGET_STATE_RULES = f"""
    WITH baskets AS ({NEWER_BASKETS}),
    totals AS (SELECT count(*) AS total, count(*) FILTER (list_contains(items, 'hri')) AS target FROM baskets),
    cells AS (SELECT * FROM (SELECT id, unnest(items) AS item FROM baskets WHERE list_contains(items, 'hri'))
              WHERE item <> 'hri' QUALIFY count(*) OVER (PARTITION BY item) >= (SELECT total * 0.02 FROM totals)),
    twos AS (SELECT id, [a.item, b.item] AS items FROM cells AS a JOIN cells AS b USING (id) WHERE a.item < b.item),
    held AS (SELECT [item] AS antecedent FROM cells UNION ALL SELECT items FROM twos UNION ALL
             SELECT list_append(items, item) FROM twos JOIN cells USING (id) WHERE item > items[2]),
    frequent AS (SELECT antecedent, count(*) AS freq_both FROM held GROUP BY antecedent
                 HAVING count(*) >= (SELECT total * 0.02 FROM totals))
    SELECT antecedent, freq_both, freq_both / count(*) AS confidence,
           abs(freq_both / count(*) - (SELECT target / total FROM totals)) AS interest
    FROM frequent JOIN baskets ON list_has_all(items, antecedent)
    GROUP BY antecedent, freq_both HAVING freq_both >= count(*) * 0.8"""

STATE_PAIR_INTEREST = f"""{state_pairs_cte("SELECT basket_id AS plant, states AS items FROM plant_baskets")}
    SELECT state_a, state_b, size_a AS freq_a, size_b AS freq_b, shared AS freq_both,
           shared / nullif(size_a, 0) AS confidence,
           confidence - size_b / (SELECT count(*) FROM plant_baskets) AS signed_interest
    FROM pairs WHERE state_a <> state_b"""

_ZONE_BASKETS = """
    SELECT basket_id AS id, list(zone_name) AS items
    FROM plant_baskets LEFT JOIN state_names ON list_contains(states, state_code) GROUP BY basket_id"""

ZONE_RULES = f"""{rules(_ZONE_BASKETS, 0.05, 0.3)}
    SELECT antecedent, consequent, freq_both, confidence, interest FROM rules"""

SITE_PLANT_RULES = f"""{rules(SITE_BASKETS, 0.05, 0.3)}
    SELECT antecedent, consequent, freq_both, confidence, interest FROM rules"""

OVERLOOKED_PLANTS = f"""{rules(SITE_BASKETS, 0.05, 0.3)}
    SELECT id AS site_id, rank, item AS plant, confidence, antecedent FROM ({recommendations_subquery(SITE_BASKETS)})"""

PLANT_COMMUNITIES = """
    WITH RECURSIVE
    cells AS (SELECT site_id, plant, count(*) OVER (PARTITION BY plant) AS freq
              FROM (SELECT DISTINCT site_id, plant FROM sightings WHERE site_id IS NOT NULL AND plant IS NOT NULL)),
    links AS MATERIALIZED (
        SELECT a.plant, b.plant AS other FROM cells AS a JOIN cells AS b USING (site_id) WHERE a.plant <> b.plant
        GROUP BY a.plant, b.plant, a.freq, b.freq HAVING count(*) >= greatest(2, a.freq * 0.3, b.freq * 0.3)),
    reached(plant, start) AS (
        SELECT plant, plant FROM links
        UNION SELECT other, start FROM reached JOIN links USING (plant) WHERE start < other)
    SELECT plant, min(start) AS community, count(*) OVER (PARTITION BY min(start)) AS community_size
    FROM reached GROUP BY plant"""

RULE_PREDICTIONS = f"""{_STATE_RULES}
    SELECT id AS basket_id, list_sort(list_distinct(list(consequent[1]))) AS predicted
    FROM baskets AS basket LEFT JOIN rules ON {RULE_APPLIES} GROUP BY id"""

RULE_RECOMMENDATIONS = f"""{_STATE_RULES}
    SELECT id AS probe_id, rank, item AS state_code, confidence, antecedent FROM ({recommendations_subquery(RANGE_PROBES)})"""

_BOTH_EDITIONS = f"""
    SELECT 'older' AS edition, id, items FROM ({OLDER_BASKETS})
    UNION ALL SELECT 'newer', id, items FROM ({NEWER_BASKETS})"""

RULE_DRIFT = f"""{rules(_BOTH_EDITIONS, 0.1, 0.3, part="edition")},
    either AS (SELECT antecedent, consequent, if(count(*) = 2, 'both', min(part)) AS found_in FROM rules GROUP BY ALL)
    SELECT antecedent, consequent,
           avg(list_has_all(items, consequent)::INT) FILTER (part = 'older') AS older_confidence,
           avg(list_has_all(items, consequent)::INT) FILTER (part = 'newer') AS newer_confidence, found_in
    FROM either JOIN baskets ON list_has_all(items, antecedent) GROUP BY antecedent, consequent, found_in"""

_BASKETS_WITH_FOLD = (
    f"SELECT (id % 5 + 5) % 5 AS own_fold, id, items FROM ({NEWER_BASKETS})"
)
_TRAINING_BASKETS = f"SELECT * FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM ({_BASKETS_WITH_FOLD})) WHERE fold <> own_fold"

RULE_CROSS_VALIDATION = f"""{rules(_TRAINING_BASKETS, 0.1, 0.3, part="fold")}
    SELECT part AS fold, antecedent, consequent, confidence, count(id) AS test_baskets,
           avg(list_has_all(items, consequent)::INT) AS test_confidence
    FROM rules LEFT JOIN ({_BASKETS_WITH_FOLD}) ON own_fold = part AND list_has_all(items, antecedent)
    GROUP BY part, antecedent, consequent, confidence"""

RULE_PREDICTION_ACCURACY = f"""{rules(OLDER_BASKETS, 0.1, 0.3)},
    tested AS (SELECT items, list_distinct(list(consequent[1])) AS predicted
               FROM ({NEWER_BASKETS}) LEFT JOIN rules ON list_has_all(items, antecedent) GROUP BY id, items),
    outcomes AS (SELECT state_code, list_contains(predicted, state_code) AS said,
                        list_contains(items, state_code) AS held
                 FROM state_list LEFT JOIN tested ON true)
    SELECT state_code, count(*) FILTER (said AND held) AS hits, count(*) FILTER (said AND NOT held) AS false_alarms,
           count(*) FILTER (held AND NOT said) AS misses, count(*) FILTER (NOT said AND NOT held) AS rejections
    FROM outcomes GROUP BY state_code"""

PLANT_COMPANIONS = """
    WITH cells AS (
        SELECT site_id, plant, count(*) OVER (PARTITION BY plant) AS freq
        FROM (SELECT DISTINCT site_id, plant FROM sightings WHERE site_id IS NOT NULL AND plant IS NOT NULL)),
    pairs AS (
        SELECT a.plant, b.plant AS companion, count(*) AS shared, a.freq + b.freq - 2 * count(*) AS dist2
        FROM cells AS a JOIN cells AS b USING (site_id) WHERE a.plant <> b.plant
        GROUP BY a.plant, b.plant, a.freq, b.freq)
    SELECT plant,
           row_number() OVER (PARTITION BY plant ORDER BY shared / (shared + dist2) DESC, companion)::INT AS rank,
           companion, shared, dist2, shared / (shared + dist2) AS similarity
    FROM pairs QUALIFY rank <= 5"""
