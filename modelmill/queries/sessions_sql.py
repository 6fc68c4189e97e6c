"""DuckDB SQL equivalents of the session queries."""

FEATURES = """
features AS (
    SELECT session_id, suffix, exported_at,
           CASE WHEN totals.transactions IS NULL THEN 0 ELSE 1 END AS label,
           coalesce(device.operating_system, '') AS os,
           device.is_mobile AS is_mobile,
           coalesce(geo_network.country, '') AS country,
           coalesce(totals.pageviews, 0) AS pageviews
    FROM web_sessions)"""

SCORED = f"""{FEATURES},
models AS (
    SELECT model_name, list((feature, category, CASE WHEN isfinite(weight) THEN weight ELSE 0 END)) AS terms
    FROM model_weights WHERE model_type = 'logistic_reg' GROUP BY model_name),
scored AS (
    SELECT model_name, features.*,
           list_sum(list_transform(terms, lambda term: term[3] * CASE term[1]
               WHEN 'intercept' THEN 1
               WHEN 'pageviews' THEN pageviews
               WHEN 'os' THEN (os = term[2])::INT
               WHEN 'country' THEN (country = term[2])::INT
               WHEN 'is_mobile' THEN (is_mobile::VARCHAR IS NOT DISTINCT FROM term[2])::INT
               ELSE 0 END)) AS margin,
           1 / (1 + exp(-margin)) AS probability
    FROM features, models)"""

_HELD_OUT = f"""{SCORED},
held_out AS (SELECT * FROM scored WHERE suffix BETWEEN '20170701' AND '20170801')"""

_COUNTS_WITH_RATES = """
SELECT *, coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall,
       coalesce(false_positives / nullif(false_positives + true_negatives, 0), 0) AS false_positive_rate
FROM counts"""

SHARD_COUNTS = """
SELECT suffix, count(*) AS row_count, count(DISTINCT session_id) AS sessions, count(DISTINCT visitor_id) AS visitors
FROM web_sessions WHERE suffix BETWEEN '20160801' AND '20170630' GROUP BY suffix"""

WINDOW_FEATURES = f"""WITH {FEATURES}
SELECT 'train' AS window_name, session_id, label, os, is_mobile, country, pageviews
FROM features WHERE suffix BETWEEN '20160801' AND '20170630'
UNION ALL
SELECT 'evaluate', session_id, label, os, is_mobile, country, pageviews
FROM features WHERE suffix BETWEEN '20170701' AND '20170801'
UNION ALL
SELECT 'predict', session_id, NULL, os, is_mobile, country, pageviews
FROM features WHERE suffix BETWEEN '20170801' AND '20170901'"""

PREDICTIONS = f"""WITH {SCORED}
SELECT model_name, session_id, os, is_mobile, country, pageviews, probability,
       (probability >= 0.5)::INT AS predicted_label
FROM scored WHERE suffix BETWEEN '20170801' AND '20170901'"""

CLASSIFIER_METRICS = f"""WITH {_HELD_OUT},
ranked AS (
    SELECT *, least(greatest(probability, 1e-7), 1 - 1e-7) AS clipped,
           rank() OVER (PARTITION BY model_name ORDER BY margin)
               + (count(*) OVER (PARTITION BY model_name, margin) - 1) / 2 AS middle_rank
    FROM held_out),
totals AS (
    SELECT model_name, count(*) AS examples, sum(label) AS positives,
           count(*) FILTER (margin >= 0) AS flagged,
           count(*) FILTER (margin >= 0 AND label = 1) AS hits,
           avg(((margin >= 0) = (label = 1))::INT) AS accuracy,
           avg(-ln(CASE WHEN label = 1 THEN clipped ELSE 1 - clipped END)) AS log_loss,
           sum(middle_rank * label) AS rank_sum
    FROM ranked GROUP BY model_name)
SELECT model_name, examples,
       coalesce(hits / nullif(flagged, 0), 0) AS precision,
       coalesce(hits / nullif(positives, 0), 0) AS recall,
       accuracy,
       coalesce(2 * hits / nullif(flagged + positives, 0), 0) AS f1_score,
       log_loss,
       (rank_sum - positives * (positives + 1) / 2) / nullif(positives * (examples - positives), 0) AS roc_auc
FROM totals"""

CONFUSION_MATRIX = f"""WITH {_HELD_OUT},
matrix_rows AS (SELECT model_name, unnest([0, 1]) AS label FROM models)
SELECT model_name, label AS expected_label,
       count(*) FILTER (margin < 0) AS predicted_0, count(*) FILTER (margin >= 0) AS predicted_1
FROM matrix_rows LEFT JOIN held_out USING (model_name, label) GROUP BY model_name, label"""

ROC_AT_THRESHOLDS = f"""WITH {_HELD_OUT},
steps AS (SELECT model_name, unnest(range(100))::INT AS step FROM models),
counts AS (
    SELECT model_name, step, step / 100 AS threshold,
           count(*) FILTER (label = 1 AND probability >= step / 100) AS true_positives,
           count(*) FILTER (label = 0 AND probability >= step / 100) AS false_positives,
           count(*) FILTER (label = 0 AND probability < step / 100) AS true_negatives,
           count(*) FILTER (label = 1 AND probability < step / 100) AS false_negatives
    FROM steps LEFT JOIN held_out USING (model_name) GROUP BY model_name, step)
{_COUNTS_WITH_RATES}"""

THRESHOLD_METRICS = f"""
SELECT model_name, step // 5 AS step, threshold, examples,
       [[true_negatives, false_positives], [false_negatives, true_positives]] AS matrix,
       coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS precision,
       points.recall,
       (true_positives + true_negatives) / examples AS accuracy,
       coalesce(2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0) AS f1_score,
       log_loss, roc_auc
FROM ({ROC_AT_THRESHOLDS}) AS points JOIN ({CLASSIFIER_METRICS}) AS whole USING (model_name)
WHERE points.step % 5 = 0"""

FULL_ROC_CURVES = f"""WITH {_HELD_OUT},
counts AS (
    SELECT DISTINCT ON (model_name, probability) model_name, probability AS threshold,
           count(*) FILTER (label = 1) OVER downwards AS true_positives,
           count(*) FILTER (label = 0) OVER downwards AS false_positives,
           count(*) FILTER (label = 0) OVER whole_model - false_positives AS true_negatives,
           count(*) FILTER (label = 1) OVER whole_model - true_positives AS false_negatives
    FROM held_out
    WINDOW whole_model AS (PARTITION BY model_name), downwards AS (PARTITION BY model_name ORDER BY probability DESC))
{_COUNTS_WITH_RATES}"""
