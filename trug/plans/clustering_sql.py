"""DuckDB SQL equivalents of the non-iterative queries in :mod:`trug.plans.clustering`."""

from trug.plans.flora_sql import SITE_BASKETS

_HABITAT_MEANS = f"""
    WITH sites AS ({SITE_BASKETS}),
    cells AS (SELECT id, habitat, unnest(items) AS plant FROM sites),
    habitats AS (SELECT habitat, count(*) AS members FROM sites WHERE habitat IS NOT NULL GROUP BY habitat),
    means AS (SELECT habitat, plant, members, count(*) AS holders, count(*) / members AS coordinate
              FROM cells JOIN habitats USING (habitat) GROUP BY habitat, plant, members)"""

CENTROID_UPDATE = f"{_HABITAT_MEANS} SELECT * FROM means"

CENTROID_DISTANCES = f"""{_HABITAT_MEANS},
    lengths AS (SELECT habitat AS centre, coalesce(fsum(coordinate ** 2), 0) AS length
                FROM habitats LEFT JOIN means USING (habitat) GROUP BY habitat),
    dots AS (SELECT id, means.habitat AS centre, fsum(coordinate) AS dot
             FROM cells JOIN means USING (plant) GROUP BY ALL)
    SELECT id AS site_id, centre, len(items) - 2 * coalesce(dot, 0) + length AS dist2
    FROM sites JOIN lengths ON true LEFT JOIN dots USING (id, centre)"""

SITE_SILHOUETTE = f"""
    WITH sites AS (SELECT * FROM ({SITE_BASKETS}) WHERE habitat IS NOT NULL),
    means AS (
        SELECT own.id, other.habitat = own.habitat AS home,
               avg(len(own.items) + len(other.items) - 2 * len(list_intersect(own.items, other.items))) AS distance
        FROM sites AS own JOIN sites AS other ON own.id <> other.id GROUP BY own.id, own.habitat, other.habitat),
    compared AS (SELECT id, habitat, min(distance) FILTER (home) AS a, min(distance) FILTER (NOT home) AS b
                 FROM sites LEFT JOIN means USING (id) GROUP BY id, habitat)
    SELECT id AS site_id, habitat,
           CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0 ELSE (b - a) / greatest(a, b) END AS silhouette
    FROM compared"""
