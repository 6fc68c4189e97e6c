"""DuckDB SQL equivalents of the run queries."""

from modelmill.queries.json_sql import (
    document,
    as_list,
    every,
    as_integer,
    as_double,
    as_string,
)

_EVALUATIONS = f"documents AS MATERIALIZED (SELECT run_id, {document('evaluations[1]')} AS doc FROM training_runs)"
_DOCUMENT_ENTRIES = """
members AS (SELECT * EXCLUDE (doc), unnest(json_keys(doc)) AS key, unnest(doc->'$.*') AS value FROM documents)"""

CHALLENGERS = f"""
documents AS MATERIALIZED (
    SELECT run_id, metric_name, {document("coalesce(test_json, evaluations[1])")} AS doc FROM training_runs),
{_DOCUMENT_ENTRIES},
contenders AS (
    SELECT run_id, started_at, job_name, metric_name, coalesce(greater_is_better, true) AS greater_is_better,
           metric, model_uri
    FROM training_runs
    LEFT JOIN (SELECT run_id, {as_double("value")} AS metric FROM members WHERE key = metric_name) USING (run_id))"""

FINAL_VALUES = f"""
WITH documents AS MATERIALIZED (
    SELECT run_id, 'history' AS document, {document("history_json")} AS doc FROM training_runs
    UNION ALL
    SELECT run_id, 'test', {document("test_json")} FROM training_runs),
{_DOCUMENT_ENTRIES}
SELECT run_id, document, key AS metric, len({as_list("value")})::INT AS epochs,
       coalesce({as_double("value")}, {as_double("value->'$[#-1]'")}) AS final_value
FROM members"""

REPORT_ROWS = f"""
WITH documents AS MATERIALIZED (SELECT run_id, {document("report_json")} AS doc FROM training_runs), {_DOCUMENT_ENTRIES}
SELECT run_id, key AS entry, {as_double("value->'precision'")} AS precision, {as_double("value->'recall'")} AS recall,
       {as_double("value->'f1-score'")} AS f1_score, {as_double("value->'support'")} AS support
FROM members WHERE json_type(value) = 'OBJECT'"""

STORED_CONFUSION_CELLS = f"""WITH {_EVALUATIONS},
stored AS MATERIALIZED (
    SELECT run_id, 'custom' AS layout, {as_list("doc->'labels'")} AS labels, doc->'matrix' AS matrix
    FROM (SELECT run_id, {document("confusion_json")} AS doc FROM training_runs)
    UNION ALL
    SELECT run_id, 'auto',
           list_transform({as_list("doc->'$.confusionMatrix.annotationSpecs'")}, lambda spec: spec->'displayName'),
           doc->'$.confusionMatrix.rows'
    FROM documents),
typed AS MATERIALIZED (
    SELECT run_id, layout, list_transform(labels, lambda name: {as_string("name")}) AS names,
           list_transform({as_list("matrix")},
                          lambda line: list_transform({as_list("line")}, lambda cell: {as_integer("cell")})) AS counts
    FROM stored),
square AS (
    SELECT run_id, layout, names,
           generate_subscripts(flatten(counts), 1) - 1 AS place, unnest(flatten(counts)) AS examples
    FROM typed
    WHERE list_count(names) = len(names) AND len(counts) = len(names)
      AND {every("counts", "line", "len(line) = len(names) AND list_count(line) = len(names)")})
SELECT run_id, layout, (place // len(names))::INT AS true_index, (place % len(names))::INT AS predicted_index,
       names[true_index + 1] AS true_name, names[predicted_index + 1] AS predicted_name, examples
FROM square"""

STORED_ROC_POINTS = f"""WITH {_EVALUATIONS},
points AS (
    SELECT run_id, generate_subscripts(curve, 1)::INT - 1 AS point_no, unnest(curve) AS point
    FROM (SELECT run_id, {as_list("doc->'confidenceMetrics'")} AS curve FROM documents)
    WHERE {every("curve", "entry", "json_type(entry) = 'OBJECT'")})
SELECT run_id, point_no, coalesce({as_double("point->'confidenceThreshold'")}, 0) AS threshold,
       coalesce({as_double("point->'recall'")}, 0) AS recall,
       coalesce({as_double("point->'falsePositiveRate'")}, 0) AS false_positive_rate
FROM points"""

THRESHOLD_DECISIONS = f"""
WITH documents AS MATERIALIZED (
    SELECT run_id, {document("thresholds_json")} AS minimums, {document("evaluations[1]")} AS measured
    FROM training_runs WHERE thresholds_json IS NOT NULL),
compared AS MATERIALIZED (
    SELECT run_id, minimums IS NOT NULL AND measured IS NOT NULL AS readable,
           list_transform(list_filter(['auPrc', 'auRoc'], lambda name: list_contains(json_keys(minimums), name)),
                          lambda name: (name, {as_double("measured->name")} < {as_double("minimums->name")})) AS checks
    FROM documents),
failures AS (
    SELECT run_id, CASE WHEN readable AND {every("checks", "c", "c[2] IS NOT NULL")}
                        THEN list_transform(list_filter(checks, lambda c: c[2]), lambda c: c[1]) END AS failed_metrics
    FROM compared)
SELECT run_id, CASE WHEN failed_metrics IS NULL THEN 'error' WHEN len(failed_metrics) > 0 THEN 'false' ELSE 'true' END
               AS decision, failed_metrics
FROM failures"""

# Unicode lowercases a dotted capital I (U+0130) to two code points, but DuckDB's lower() does not.
RUN_NAMES = """
SELECT run_id,
       trim(regexp_replace(lower(replace(job_name, chr(304), 'i' || chr(775))), '[^a-z0-9-]+', '-', 'g'), '-') AS slug,
       slug || '-' || strftime(started_at, '%Y%m%d%H%M%S') AS run_name,
       coalesce(regexp_full_match(job_name, '[a-z0-9-]{1,128}') AND job_name[1] <> '-', false) AS name_allowed
FROM training_runs"""

SMOKE_TEST_FLAGS = """
WITH flags AS (
    SELECT run_id, run_args,
           list_max(list_transform(run_args, lambda word, place: CASE word WHEN '--test-run' THEN place END)) AS flag_at
    FROM training_runs)
SELECT run_id, run_args[flag_at + 1] AS flag_word,
       CASE WHEN flag_at IS NULL OR lower(flag_word) IN ('no', 'false', 'f', 'n', '0') THEN false
            WHEN lower(flag_word) IN ('yes', 'true', 't', 'y', '1') THEN true END AS test_run,
       test_run IS NOT NULL AS is_valid
FROM flags"""

MODEL_LOCATIONS = """
WITH located AS (
    SELECT run_id, model_uri, nullif(strpos(model_uri, '://'), 0) AS mark,
           regexp_replace(model_uri[coalesce(mark + 3, 1):], '/$', '') AS location
    FROM training_runs)
SELECT run_id, left(model_uri, mark - 1) AS scheme,
       CASE WHEN location IS NOT NULL THEN split_part(location, '/', 1) END AS bucket,
       substr(location, nullif(strpos(location, '/'), 0) + 1) AS object_key,
       model_uri || CASE WHEN right(model_uri, 1) IN ('', '/') THEN '1' ELSE '/1' END AS version_uri
FROM located"""

# Within each (job, metric, direction) group, compare runs in start order against the current incumbent.
REVIEW_DECISIONS = f"""WITH RECURSIVE {CHALLENGERS},
turns AS MATERIALIZED (
    SELECT *, lag(run_id) OVER (PARTITION BY job_name, metric_name, greater_is_better ORDER BY started_at, run_id)
              AS previous
    FROM contenders),
judged(run_id, metric, incumbent_run_id, incumbent_metric, accepted) AS (
    SELECT run_id, metric, NULL::BIGINT, NULL::DOUBLE, true FROM turns WHERE previous IS NULL
    UNION ALL
    SELECT turns.run_id, turns.metric,
           CASE WHEN accepted THEN judged.run_id ELSE incumbent_run_id END,
           CASE WHEN accepted THEN judged.metric ELSE incumbent_metric END AS bar,
           CASE WHEN bar IS NULL THEN true WHEN turns.metric IS NULL THEN false
                WHEN greater_is_better THEN turns.metric >= bar ELSE turns.metric <= bar END
    FROM judged JOIN turns ON turns.previous = judged.run_id)
SELECT * FROM judged"""
