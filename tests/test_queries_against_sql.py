"""Test that each query with a SQL equivalent returns the same columns and rows as its reference SQL."""

import pytest

from tests.helpers import assert_same_rows, run_sql, tuples
from trug.plans import (
    baskets,
    baskets_sql,
    clustering,
    clustering_sql,
    itemsets,
    itemsets_sql,
    reports,
    reports_sql,
    rules,
    rules_sql,
    streams,
    streams_sql,
    vectors,
    vectors_sql,
    warehouse,
    warehouse_sql,
)

SQL_BY_QUERY = {
    reports.first_baskets_report: reports_sql.FIRST_BASKETS_REPORT,
    reports.top_itemsets_report: reports_sql.TOP_ITEMSETS_REPORT,
    reports.top_rules_report: reports_sql.TOP_RULES_REPORT,
    reports.top_interests_report: reports_sql.TOP_INTERESTS_REPORT,
    reports.prepare_vectors_membership: reports_sql.PREPARE_VECTORS_MEMBERSHIP,
    reports.state_pair_distances: reports_sql.STATE_PAIR_DISTANCES,
    reports.full_analysis_run: reports_sql.FULL_ANALYSIS_RUN,
    baskets.basket_scan: baskets_sql.BASKET_SCAN,
    baskets.basket_load_validated: baskets_sql.BASKET_LOAD_VALIDATED,
    baskets.basket_lines_export: baskets_sql.BASKET_LINES_EXPORT,
    baskets.basket_file_from_sightings: baskets_sql.BASKET_FILE_FROM_SIGHTINGS,
    baskets.basket_revisions_merge: baskets_sql.BASKET_REVISIONS_MERGE,
    baskets.basket_count: baskets_sql.BASKET_COUNT,
    baskets.baskets_with_state: baskets_sql.BASKETS_WITH_STATE,
    itemsets.frequent_itemsets: itemsets_sql.FREQUENT_ITEMSETS,
    itemsets.closed_and_maximal_itemsets: itemsets_sql.CLOSED_AND_MAXIMAL_ITEMSETS,
    itemsets.threshold_sweep: itemsets_sql.THRESHOLD_SWEEP,
    itemsets.itemset_support_lookup: itemsets_sql.ITEMSET_SUPPORT_LOOKUP,
    itemsets.habitat_itemsets: itemsets_sql.HABITAT_ITEMSETS,
    itemsets.itemsets_after_revisions: itemsets_sql.ITEMSETS_AFTER_REVISIONS,
    rules.association_rules: rules_sql.ASSOCIATION_RULES,
    rules.rule_interest: rules_sql.RULE_INTEREST,
    rules.rule_measures: rules_sql.RULE_MEASURES,
    rules.productive_rules: rules_sql.PRODUCTIVE_RULES,
    rules.target_state_rules: rules_sql.TARGET_STATE_RULES,
    rules.state_pair_interest: rules_sql.STATE_PAIR_INTEREST,
    rules.zone_rules: rules_sql.ZONE_RULES,
    rules.site_plant_rules: rules_sql.SITE_PLANT_RULES,
    rules.overlooked_plants: rules_sql.OVERLOOKED_PLANTS,
    rules.plant_communities: rules_sql.PLANT_COMMUNITIES,
    rules.plant_companions: rules_sql.PLANT_COMPANIONS,
    rules.rule_predictions: rules_sql.RULE_PREDICTIONS,
    rules.rule_recommendations: rules_sql.RULE_RECOMMENDATIONS,
    rules.rule_drift: rules_sql.RULE_DRIFT,
    rules.rule_cross_validation: rules_sql.RULE_CROSS_VALIDATION,
    rules.rule_prediction_accuracy: rules_sql.RULE_PREDICTION_ACCURACY,
    warehouse.order_brand_rules: warehouse_sql.ORDER_BRAND_RULES,
    warehouse.returned_part_interests: warehouse_sql.RETURNED_PART_INTERESTS,
    vectors.vector_dimensions: vectors_sql.VECTOR_DIMENSIONS,
    vectors.state_vectors: vectors_sql.STATE_VECTORS,
    vectors.state_vector_lookup: vectors_sql.STATE_VECTOR_LOOKUP,
    vectors.state_vectors_refresh: vectors_sql.STATE_VECTORS_REFRESH,
    vectors.state_distance_matrix: vectors_sql.STATE_DISTANCE_MATRIX,
    vectors.range_neighbours: vectors_sql.RANGE_NEIGHBOURS,
    clustering.centroid_update: clustering_sql.CENTROID_UPDATE,
    clustering.centroid_distances: clustering_sql.CENTROID_DISTANCES,
    clustering.site_silhouette: clustering_sql.SITE_SILHOUETTE,
    streams.stream_basket_ingest: streams_sql.STREAM_BASKET_INGEST,
    streams.stream_pair_rules: streams_sql.STREAM_PAIR_RULES,
    streams.stream_plant_ranges: streams_sql.STREAM_PLANT_RANGES,
    streams.stream_revised_support: streams_sql.STREAM_REVISED_SUPPORT,
    streams.stream_state_distances: streams_sql.STREAM_STATE_DISTANCES,
    streams.stream_monthly_support: streams_sql.STREAM_MONTHLY_SUPPORT,
    streams.stream_rule_predictions: streams_sql.STREAM_RULE_PREDICTIONS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("fixture", ["sample_tables", "odd_tables", "empty_tables"])
def test_query_matches_reference_sql(spark, request, fixture, query):
    folder = request.getfixturevalue(fixture)
    result = query(spark, folder)
    expected = run_sql(folder, SQL_BY_QUERY[query])
    assert result.columns == expected.column_names
    assert_same_rows(result, tuples(expected))
    assert expected.num_rows or fixture == "empty_tables"


@pytest.mark.parametrize(
    "query",
    [
        baskets.basket_scan,
        itemsets.itemset_support_lookup,
        itemsets.itemsets_after_revisions,
        rules.plant_communities,
        rules.plant_companions,
        rules.rule_interest,
        streams.stream_monthly_support,
        streams.stream_revised_support,
        streams.stream_state_distances,
    ],
)
def test_query_matches_reference_sql_on_dirty_data(spark, damaged_tables, query):
    assert_same_rows(
        query(spark, damaged_tables),
        tuples(run_sql(damaged_tables, SQL_BY_QUERY[query])),
    )


@pytest.mark.parametrize("fixture", ["larger_tables", "empty_tables"])
def test_sequences_match_reference_sql(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    expected = tuples(run_sql(folder, itemsets_sql.SITE_PLANT_SEQUENCES))
    assert_same_rows(itemsets.site_plant_sequences(spark, folder), expected)
    assert expected or fixture == "empty_tables"
