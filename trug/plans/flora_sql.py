"""DuckDB common table expressions (CTEs) and SQL fragments shared by the other ``_sql`` modules."""

OLDER_BASKETS = """
    SELECT row_number() OVER (ORDER BY file_name, byte_offset) - 1 AS id, file_name, byte_offset, line_text,
           string_split(line_text, ',')[1] AS plant, string_split(line_text, ',')[2:] AS items
    FROM plant_lines"""

NEWER_BASKETS = "SELECT basket_id AS id, plant, coalesce(list_distinct(states), []) AS items FROM plant_baskets"

RANGE_PROBES = "SELECT probe_id AS id, coalesce(list_distinct(states), []) AS items FROM range_probes"

REVISED_BASKETS = """
    SELECT basket_id, plant, states, revision_id
    FROM (SELECT * FROM basket_revisions
          QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY revised_at DESC, revision_id DESC) = 1)
    WHERE NOT withdrawn
    UNION ALL
    SELECT basket_id, plant, states, NULL FROM plant_baskets ANTI JOIN basket_revisions USING (basket_id)"""

SITE_BASKETS = """
    SELECT site_id AS id, habitat, coalesce(list(DISTINCT plant) FILTER (plant IS NOT NULL), []) AS items
    FROM survey_sites LEFT JOIN sightings USING (site_id) GROUP BY ALL"""

RULE_APPLIES = "list_has_all(basket.items, antecedent) AND NOT list_has_all(basket.items, consequent)"


def itemsets_cte(baskets: str, support: float, part: str = "0", floor: int = 1) -> str:
    """Build the ``itemsets(part, items, freq, total)`` CTE of frequent itemsets, grouping baskets by ``part``."""
    return f"""
    WITH RECURSIVE
    baskets AS MATERIALIZED (SELECT {part} AS part, id, items FROM ({baskets})),
    totals AS (SELECT part, count(*) AS total, greatest(count(*) * {support}, {floor}) AS need
               FROM baskets GROUP BY part),
    cells AS MATERIALIZED (
        SELECT part, id, item, need
        FROM (SELECT part, id, unnest(list_distinct(items)) AS item FROM baskets) JOIN totals USING (part)
        QUALIFY count(*) OVER (PARTITION BY part, item) >= need),
    grown(part, items, holders) AS (
        SELECT part, [item], list(id) FROM cells GROUP BY part, item
        UNION ALL
        SELECT part, list_append(items, item), list(id)
        FROM (SELECT part, items, items[-1] AS last, unnest(holders) AS id FROM grown) JOIN cells USING (part, id)
        WHERE item > last GROUP BY part, items, item, need HAVING count(*) >= need),
    itemsets AS MATERIALIZED (SELECT part, items, len(holders) AS freq, total FROM grown JOIN totals USING (part))"""


def rules(baskets: str, support: float, confidence: float, part: str = "0") -> str:
    """Extend :func:`itemsets_cte` with candidate rules (``splits``) and those meeting ``confidence`` (``rules``)."""
    return f"""{itemsets_cte(baskets, support, part)},
    splits AS MATERIALIZED (
        SELECT whole.part, a.items AS antecedent, c.items AS consequent, whole.total,
               whole.freq AS freq_both, a.freq AS freq_antecedent, c.freq AS freq_consequent,
               whole.freq / a.freq AS confidence, abs(whole.freq / a.freq - c.freq / whole.total) AS interest
        FROM (SELECT *, unnest(items) AS item FROM itemsets) AS whole
        JOIN itemsets AS a ON a.part = whole.part AND a.items = list_filter(whole.items, lambda x: x <> whole.item)
        JOIN itemsets AS c ON c.part = whole.part AND c.items = [whole.item]),
    rules AS (SELECT * FROM splits WHERE freq_both >= freq_antecedent * {confidence})"""


def recommendations_subquery(baskets: str) -> str:
    """Build a subquery over ``rules`` for the top three consequents per basket ``id``, each with its best rule."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY confidence DESC, item)::INT AS rank
    FROM (SELECT id, consequent[1] AS item, confidence, antecedent FROM ({baskets}) AS basket JOIN rules ON {RULE_APPLIES}
          QUALIFY row_number() OVER (PARTITION BY id, item ORDER BY confidence DESC, len(antecedent), antecedent) = 1)
    QUALIFY rank <= 3"""


def state_pairs_cte(baskets: str) -> str:
    """Build CTEs for nonzero vector entries ``ones(state_code, plant)``, state ``sizes`` and all ordered ``pairs``."""
    return f"""
    WITH ones AS (
        SELECT DISTINCT state_code, plant
        FROM (SELECT plant, unnest(items) AS state_code FROM ({baskets})) JOIN state_list USING (state_code)
        WHERE plant IS NOT NULL),
    sizes AS (SELECT state_code, count(plant) AS size FROM state_list LEFT JOIN ones USING (state_code) GROUP BY ALL),
    common AS (SELECT a.state_code AS state_a, b.state_code AS state_b, count(*) AS shared
               FROM ones AS a JOIN ones AS b USING (plant) GROUP BY ALL),
    pairs AS (
        SELECT a.state_code AS state_a, b.state_code AS state_b, a.size AS size_a, b.size AS size_b,
               coalesce(common.shared, 0) AS shared, a.size + b.size - 2 * coalesce(common.shared, 0) AS dist2
        FROM sizes AS a JOIN sizes AS b ON true
        LEFT JOIN common ON common.state_a = a.state_code AND common.state_b = b.state_code)"""


def format_list_sql(list_expr: str) -> str:
    """Build a SQL expression that formats a list of strings in the bracket notation used in report lines."""
    quoted = (
        f"list_transform({list_expr}, lambda x: coalesce('''' || x || '''', 'None'))"
    )
    return f"if({list_expr} IS NULL, 'None', '[' || coalesce(array_to_string({quoted}, ', '), '') || ']')"
