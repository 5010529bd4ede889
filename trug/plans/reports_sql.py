"""DuckDB SQL equivalents of the queries in :mod:`trug.plans.reports`."""

from trug.plans.flora_sql import (
    OLDER_BASKETS,
    itemsets_cte,
    format_list_sql,
    rules,
    state_pairs_cte,
)

FIRST_BASKETS_REPORT = f"""
    SELECT id, plant, items AS states, id || ',' || plant || ',' || {format_list_sql("items")} AS report_line
    FROM ({OLDER_BASKETS}) WHERE id < 11"""

TOP_ITEMSETS_REPORT = f"""{itemsets_cte(OLDER_BASKETS, 0.1)}
    SELECT row_number() OVER (ORDER BY len(items) DESC, freq DESC, items)::INT AS rank, items, freq
    FROM itemsets QUALIFY rank <= 15"""

TOP_RULES_REPORT = f"""{rules(OLDER_BASKETS, 0.1, 0.3)}
    SELECT row_number() OVER (ORDER BY len(antecedent) DESC, confidence DESC, antecedent, consequent)::INT AS rank,
           antecedent, consequent, confidence
    FROM rules QUALIFY rank <= 15"""

TOP_INTERESTS_REPORT = f"""{rules(OLDER_BASKETS, 0.1, 0.3)}
    SELECT row_number() OVER (ORDER BY len(antecedent) DESC, interest DESC, antecedent, consequent)::INT AS rank,
           antecedent, consequent, confidence, consequent AS items, freq_consequent AS freq, interest
    FROM rules QUALIFY rank <= 15"""

PREPARE_VECTORS_MEMBERSHIP = f"""{state_pairs_cte(OLDER_BASKETS)}
    SELECT probe_id, probe.plant, probe.state_code, ones.plant IS NOT NULL AS present
    FROM membership_probes AS probe LEFT JOIN ones USING (plant, state_code)"""

STATE_PAIR_DISTANCES = f"""{state_pairs_cte(OLDER_BASKETS)}
    SELECT probe_id, state_a, state_b, dist2 FROM distance_probes LEFT JOIN pairs USING (state_a, state_b)"""

FULL_ANALYSIS_RUN = f"""{rules(OLDER_BASKETS, 0.1, 0.3)}
    SELECT 'baskets' AS output_name, count(*) AS row_count FROM baskets
    UNION ALL SELECT 'itemsets', count(*) FROM itemsets
    UNION ALL SELECT 'rules', count(*) FROM rules
    UNION ALL SELECT 'vectors', count(*) FROM ({state_pairs_cte(OLDER_BASKETS)} SELECT * FROM ones)
    UNION ALL SELECT 'classes', count(*) FROM state_list"""
