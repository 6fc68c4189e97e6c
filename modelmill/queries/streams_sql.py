"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from modelmill.queries.manifests_sql import ITEMS
from modelmill.queries.patches_sql import COLOURISED
from modelmill.queries.runs_sql import CHALLENGERS
from modelmill.queries.scores_sql import PIXELS
from modelmill.queries.sessions_sql import FEATURES, SCORED
from modelmill.queries.text_sql import EXAMPLES

FEATURE_SHARD_TOTALS = f"""WITH {FEATURES}
SELECT suffix, count(*) AS row_count, sum(label)::BIGINT AS purchases, sum(pageviews)::BIGINT AS pageviews,
       count(*) FILTER (is_mobile) AS mobile_rows
FROM (SELECT DISTINCT ON (session_id, exported_at) * FROM features) GROUP BY suffix"""

LATEST_PREDICTIONS = f"""WITH {SCORED}
SELECT session_id, suffix, exported_at, probability, (margin >= 0)::INT AS predicted_label
FROM scored WHERE model_name = (SELECT max(model_name) FROM models)
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY exported_at DESC) = 1"""

IMPORT_SUMMARY = f"""WITH {ITEMS}
SELECT dataset, source_file, count(*) FILTER (is_item) AS imported, count(*) FILTER (NOT is_item) AS quarantined,
       min(line_no) FILTER (NOT is_item) AS first_bad_line
FROM (SELECT *, line_id IN (SELECT line_id FROM items) AS is_item FROM manifest_lines) GROUP BY dataset, source_file"""

COMPLETE_EXAMPLES = f"""WITH {EXAMPLES}
SELECT line_id, ml_use, uri, label_index, body, greatest(written_at, updated_at) AS ready_at FROM examples"""

PIXEL_METRICS = f"""WITH chosen_tiles AS (FROM pixel_scores), {PIXELS}
SELECT run_id, count(DISTINCT tile_no) AS tiles, count(*) AS pixels,
       avg((guess = true_class)::INT) AS accuracy, mean_iou
FROM pixels JOIN mean_ious USING (run_id) GROUP BY run_id, mean_iou"""

MASK_CHECKSUMS = f"""WITH {COLOURISED}
SELECT mask_md5, count(*) AS copies,
       first(patch_id ORDER BY written_at, patch_id, annotator) AS first_patch_id,
       first(annotator ORDER BY written_at, patch_id, annotator) AS first_annotator
FROM checksums GROUP BY mask_md5"""

BEST_RUNS = f"""WITH {CHALLENGERS}
SELECT job_name, metric_name, greater_is_better, count(*) OVER contest AS runs, run_id, metric, model_uri
FROM contenders WHERE job_name IS NOT NULL AND metric IS NOT NULL
WINDOW contest AS (PARTITION BY job_name, metric_name, greater_is_better)
QUALIFY row_number() OVER (
    contest ORDER BY CASE WHEN greater_is_better THEN -metric ELSE metric END, started_at DESC, run_id DESC) = 1"""
