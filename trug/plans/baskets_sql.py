"""DuckDB reference queries for :mod:`trug.plans.baskets`."""

from trug.plans.flora_sql import (
    NEWER_BASKETS,
    OLDER_BASKETS,
    REVISED_BASKETS,
    format_list_sql,
)

BASKET_SCAN = f"SELECT id, plant, items AS states FROM ({OLDER_BASKETS})"

BASKET_LOAD_VALIDATED = f"""
    WITH known AS (SELECT state_code FROM state_list UNION SELECT state_code FROM state_names)
    SELECT file_name, byte_offset, plant,
           CASE WHEN line_text = '' THEN 'blank'
                WHEN replace(plant, ' ', '') = '' THEN 'no_plant'
                WHEN len(items) = 0 THEN 'no_states'
                WHEN NOT list_has_all((SELECT coalesce(list(state_code), []) FROM known), items) THEN 'unknown_state'
                WHEN list_unique(items) < len(items) THEN 'repeated_state'
                ELSE 'ok' END AS verdict
    FROM ({OLDER_BASKETS})"""

BASKET_LINES_EXPORT = f"""
    SELECT basket_id, basket_id || ',' || coalesce(plant, 'None') || ',' || {format_list_sql("states")} AS report_line
    FROM plant_baskets"""

BASKET_FILE_FROM_SIGHTINGS = r"""
    SELECT row_number() OVER (ORDER BY plant) - 1 AS id, plant,
           plant || ',' || string_agg(DISTINCT state_code, ',' ORDER BY state_code) AS line_text
    FROM sightings
    WHERE regexp_full_match(plant, '[^,\r\n]+') AND regexp_full_match(state_code, '[^,\r\n]+')
    GROUP BY plant"""

BASKET_REVISIONS_MERGE = REVISED_BASKETS

BASKET_COUNT = f"""
    SELECT count(*) AS baskets, count(*) FILTER (len(items) = 0) AS empty_baskets, count(DISTINCT plant) AS plants,
           (SELECT count(DISTINCT state) FROM (SELECT unnest(states) AS state FROM plant_baskets)) AS states,
           coalesce(sum(len(items)), 0)::BIGINT AS cells, coalesce(max(len(items)), 0) AS largest
    FROM ({NEWER_BASKETS})"""

BASKETS_WITH_STATE = (
    "SELECT basket_id, plant FROM plant_baskets WHERE list_contains(states, 'vel')"
)
