"""DuckDB SQL equivalents of the score queries."""

# Parquet statistics exclude NaN, so DuckDB may optimise away the range check; isfinite is always evaluated.
_BINARY_CASES = "cases AS (FROM binary_scores WHERE label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1)"

_CUMULATIVE_COUNTS = """
levels AS (
    SELECT *, sum(positives) OVER downwards AS hits, sum(negatives) OVER downwards AS false_alarms,
           sum(positives) OVER whole_run AS all_positives, sum(negatives) OVER whole_run AS all_negatives
    FROM (SELECT run_id, score, sum(label) AS positives, sum(1 - label) AS negatives FROM cases GROUP BY ALL)
    WINDOW whole_run AS (PARTITION BY run_id), downwards AS (PARTITION BY run_id ORDER BY score DESC)),
areas AS (
    SELECT run_id, sum(positives)::BIGINT AS positives, sum(negatives)::BIGINT AS negatives,
           sum(positives * (all_negatives - false_alarms + negatives / 2))
               / nullif(sum(positives) * sum(negatives), 0) AS au_roc,
           sum(positives * hits / (hits + false_alarms)) / nullif(sum(positives), 0) AS au_prc
    FROM levels GROUP BY run_id)"""

_CLASS_ROWS = """
predictions AS (
    SELECT run_id, example_id, label, scores, class_names,
           list_position(scores, list_max(scores)) - 1 AS predicted_index,
           CASE WHEN isfinite(weight) THEN weight ELSE 1 END AS weight
    FROM class_scores JOIN training_runs USING (run_id)
    WHERE len(class_names) >= 1 AND len(scores) = len(class_names)
      AND len(list_filter(scores, lambda score: isfinite(score))) = len(scores)),
labelled AS (SELECT *, label AS true_index FROM predictions WHERE label BETWEEN 0 AND len(scores) - 1),
classes AS (
    SELECT run_id, generate_subscripts(class_names, 1)::INT - 1 AS class_index, unnest(class_names) AS name
    FROM training_runs WHERE run_id IN (SELECT run_id FROM labelled)),
cells AS (
    SELECT run_id, true_index, predicted_index, true_name, predicted_name,
           count(weight) AS examples, coalesce(sum(weight), 0) AS total_weight
    FROM classes AS down(run_id, true_index, true_name)
    JOIN classes AS across(run_id, predicted_index, predicted_name) USING (run_id)
    LEFT JOIN labelled USING (run_id, true_index, predicted_index)
    GROUP BY ALL)"""

_RATES = """
    coalesce(correct / nullif(predicted, 0), 0) AS precision,
    coalesce(correct / nullif(support, 0), 0) AS recall,
    coalesce(2 * correct / nullif(support + predicted, 0), 0) AS f1_score"""

# `pixel_classes` has one row per run and class present in the ground truth or predictions of `chosen_tiles`.
PIXELS = """
tiles AS MATERIALIZED (
    SELECT *, row_number() OVER () AS tile_no FROM chosen_tiles
    WHERE channels >= 1 AND len(truth) > 0 AND len(scores) = len(truth) * channels
      AND len(list_filter(truth, lambda t: t BETWEEN 0 AND greatest(channels, 2) - 1)) = len(truth)
      AND len(list_filter(scores, lambda score: isfinite(score))) = len(scores)),
pixel_logits AS (
    SELECT tile_no, slot // channels AS place, list(score::DOUBLE ORDER BY slot) AS logits
    FROM (SELECT tile_no, channels, generate_subscripts(scores, 1) - 1 AS slot, unnest(scores) AS score FROM tiles)
    GROUP BY ALL),
pixels AS (
    SELECT *, CASE channels WHEN 1 THEN (logits[1] > 0.5)::INT
                            ELSE list_position(logits, list_max(logits)) - 1 END AS guess
    FROM (SELECT run_id, example_id, tile_no, channels, CASE WHEN isfinite(weight) THEN weight ELSE 1 END AS weight,
                 generate_subscripts(truth, 1) - 1 AS place, unnest(truth)::INT AS true_class
          FROM tiles)
    JOIN pixel_logits USING (tile_no, place)),
pixel_classes AS (
    SELECT run_id, class_index,
           count(*) FILTER (true_class = class_index) AS support,
           count(*) FILTER (guess = class_index) AS predicted,
           count(*) FILTER (true_class = guess) AS correct,
           avg((true_class = guess)::INT) AS iou,
           sum(weight * (true_class = guess)::INT) / nullif(sum(weight), 0) AS weighted_iou
    FROM (SELECT *, unnest(list_distinct([true_class, guess])) AS class_index FROM pixels)
    GROUP BY run_id, class_index),
mean_ious AS (SELECT run_id, avg(iou) AS mean_iou FROM pixel_classes GROUP BY run_id)"""

ROC_CURVES = f"""WITH {_BINARY_CASES}, {_CUMULATIVE_COUNTS}
SELECT run_id, score AS threshold, hits::BIGINT AS true_positives, false_alarms::BIGINT AS false_positives,
       coalesce(hits / nullif(all_positives, 0), 0) AS recall,
       coalesce(false_alarms / nullif(all_negatives, 0), 0) AS false_positive_rate
FROM levels"""

AUC_METRICS = f"WITH {_BINARY_CASES}, {_CUMULATIVE_COUNTS} SELECT * FROM areas"

PREDICTED_CLASSES = f"""WITH {_CLASS_ROWS}
SELECT run_id, example_id, predicted_index, class_names[predicted_index + 1] AS predicted_name,
       list_max(scores)::DOUBLE AS confidence
FROM predictions"""

WEIGHTED_CONFUSION = f"WITH {_CLASS_ROWS} SELECT * FROM cells"

NESTED_MATRICES = f"""WITH {_CLASS_ROWS}
SELECT run_id, list(true_name ORDER BY true_index) AS labels, list(counts ORDER BY true_index) AS matrix
FROM (SELECT run_id, true_index, true_name, list(examples ORDER BY predicted_index) AS counts FROM cells GROUP BY ALL)
GROUP BY run_id"""

CLASS_REPORTS = f"""WITH {_CLASS_ROWS},
counts AS (
    SELECT run_id, class_index, name, count(*) FILTER (label = class_index) AS support,
           count(*) FILTER (predicted_index = class_index) AS predicted,
           count(*) FILTER (label = class_index AND predicted_index = class_index) AS correct
    FROM classes JOIN labelled USING (run_id) GROUP BY run_id, class_index, name),
rates AS (SELECT run_id, class_index AS entry_no, name AS entry, {_RATES}, support FROM counts),
entries AS (
    FROM rates
    UNION ALL
    SELECT run_id, count(*)::INT, 'macro avg', avg(precision), avg(recall), avg(f1_score), sum(support)::BIGINT
    FROM rates GROUP BY run_id
    UNION ALL
    SELECT run_id, count(*)::INT + 1, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
           weighted_avg(f1_score, support), sum(support)::BIGINT
    FROM rates GROUP BY run_id)
SELECT * FROM entries
JOIN (SELECT run_id, sum(correct) / sum(support) AS accuracy FROM counts GROUP BY run_id) USING (run_id)"""

LOSS_AND_ACCURACY = f"""WITH {_CLASS_ROWS}
SELECT run_id, 'accuracy' AS metric, avg((predicted_index = label)::INT) AS metric_value FROM labelled GROUP BY run_id
UNION ALL
SELECT run_id, 'loss', avg(-ln(least(greatest(scores[label + 1]::DOUBLE, 1e-7), 1 - 1e-7)))
FROM labelled GROUP BY run_id"""

MICRO_AVERAGED_AUC = f"""WITH {_CLASS_ROWS},
cases AS (
    SELECT run_id, unnest(scores) AS score, (generate_subscripts(scores, 1) = true_index + 1)::INT AS label
    FROM labelled),
{_CUMULATIVE_COUNTS}
SELECT run_id, positives AS examples, au_prc, au_roc FROM areas"""

PREDICTED_MASKS = f"""WITH chosen_tiles AS (FROM pixel_scores), {PIXELS}
SELECT run_id, example_id, list(guess ORDER BY place) AS predicted_mask
FROM pixels GROUP BY run_id, example_id, tile_no"""

PIXEL_REPORTS = f"""WITH chosen_tiles AS (FROM pixel_scores), {PIXELS},
classes AS (SELECT run_id, unnest(range(greatest(max(channels), 2)))::INT AS class_index FROM tiles GROUP BY run_id)
SELECT run_id, class_index, coalesce(support, 0) AS support, coalesce(predicted, 0) AS predicted,
       coalesce(correct, 0) AS correct, {_RATES}, coalesce(iou, 0) AS iou
FROM classes LEFT JOIN pixel_classes USING (run_id, class_index)"""

LOGIT_METRICS = f"""WITH chosen_tiles AS (FROM pixel_scores WHERE channels >= 2), {PIXELS}
SELECT run_id, count(*) AS pixels,
       avg(ln(list_sum(list_transform(logits, lambda logit: exp(logit - top))))
           + (top - logits[true_class + 1])) AS loss,
       avg((guess = true_class)::INT) AS accuracy, mean_iou
FROM (SELECT *, list_max(logits) AS top FROM pixels) JOIN mean_ious USING (run_id) GROUP BY run_id, mean_iou"""

WEIGHTED_MEAN_IOU = f"""WITH chosen_tiles AS (FROM pixel_scores WHERE channels >= 2), {PIXELS}
SELECT run_id, count(weighted_iou)::INT AS valid_classes, coalesce(avg(weighted_iou), 0) AS mean_iou
FROM pixel_classes GROUP BY run_id"""

BINARY_MEAN_IOU = f"""WITH chosen_tiles AS (FROM pixel_scores WHERE channels = 1), {PIXELS}
SELECT run_id, sum(support)::BIGINT AS pixels, max(iou) FILTER (class_index = 1) AS foreground_iou,
       max(iou) FILTER (class_index = 0) AS background_iou, avg(iou) AS mean_iou
FROM pixel_classes GROUP BY run_id"""
