"""Reference SQL for the feature selection jobs that read stored feature lists."""

from shutterwatch.plans.shared_sql import FEATURE_CELLS
from shutterwatch.selection.lists import METHODS

_ENTRIES = f"""
entries AS (
    SELECT run_id, feature, method_name, list_position({list(METHODS)}, method_name) AS preference, min(list_pos) AS pos
    FROM feature_lists WHERE method_name IN {METHODS} GROUP BY ALL
)"""

CHOSEN_FEATURES = f"""
WITH {_ENTRIES}
SELECT run_id, feature, method_name,
       (row_number() OVER (PARTITION BY run_id, method_name ORDER BY pos))::INT AS feature_pos
FROM entries QUALIFY preference = min(preference) OVER (PARTITION BY run_id)
"""

FEATURE_CONSENSUS = f"""
WITH {_ENTRIES}
SELECT run_id, feature, count(*)::INT AS methods_count, string_agg(method_name, ', ' ORDER BY preference) AS methods,
       count(*) >= 2 AS is_common,
       (row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, feature))::INT AS consensus_rank
FROM entries GROUP BY run_id, feature
"""

UNSELECTED_FEATURES = f"""
WITH {FEATURE_CELLS}
SELECT feature, count(*) FILTER (raw <> 0) AS nonzero_rows FROM features LEFT JOIN cells USING (feature_pos)
WHERE feature NOT IN (SELECT feature FROM feature_lists WHERE run_id = (SELECT max(run_id) FROM feature_lists))
GROUP BY feature
"""
