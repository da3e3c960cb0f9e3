"""DuckDB SQL for evaluating deployed models and training runs."""

from fretscope.queries.common_sql import UNIQUE_EVENTS_CTE, clipped_log_loss

_LABELLED_EVENTS_CTE = f"""{UNIQUE_EVENTS_CTE},
truths AS (
    SELECT image_hash, min(label) AS truth, min(id) AS catalog_id
    FROM image_catalog GROUP BY image_hash HAVING count(DISTINCT label) = 1),
labelled AS (SELECT * FROM unique_events JOIN truths USING (image_hash))"""

_SCORED_OUTPUTS_CTE = f"""judged AS (
    SELECT run_id, epoch, split, label, logits[2]::DOUBLE - logits[1] AS margin,
        coalesce(len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2]) AND id IS NOT NULL, false) AS usable,
        if(margin > 0, 'electric', 'acoustic') AS predicted, (predicted = label)::INTEGER AS hit,
        {clipped_log_loss("1 / (1 + exp(if(label = 'electric', -margin, margin)))")} AS loss
    FROM (SELECT DISTINCT * FROM run_outputs) LEFT JOIN image_catalog ON id = image_id)"""

CONFUSION_MATRIX = f"""
WITH {_LABELLED_EVENTS_CTE},
cells AS (
    SELECT *, unnest(['acoustic', 'acoustic', 'electric', 'electric']) AS cell_truth,
        unnest(['acoustic', 'electric', 'acoustic', 'electric']) AS cell_class
    FROM labelled)
SELECT model_version, cell_truth AS truth, cell_class AS predicted_class,
    count(*) FILTER (cells.truth = cell_truth AND cells.predicted_class = cell_class) AS n_events
FROM cells GROUP BY 1, 2, 3
"""

CLASS_METRICS = f"""
WITH {_LABELLED_EVENTS_CTE}
SELECT model_version, class_name, count(*) FILTER (truth = class_name) AS n_true,
    count(*) FILTER (predicted_class = class_name) AS n_predicted,
    count(*) FILTER (truth = class_name AND predicted_class = class_name) AS n_correct,
    n_correct / nullif(n_predicted, 0) AS class_precision, n_correct / nullif(n_true, 0) AS class_recall,
    avg((truth = predicted_class)::INTEGER) AS accuracy
FROM (SELECT *, unnest(['acoustic', 'electric']) AS class_name FROM labelled) GROUP BY model_version, class_name
"""

LOG_LOSS = f"""
WITH {_LABELLED_EVENTS_CTE}
SELECT model_version, count(*) AS n_events,
    avg({clipped_log_loss("if(truth = 'electric', p.electric, p.acoustic)")}) AS log_loss
FROM (SELECT *, all_class_probabilities AS p FROM labelled) GROUP BY model_version
"""

CALIBRATION = f"""
WITH {_LABELLED_EVENTS_CTE}
SELECT model_version, least(floor(confidence_score * 10), 9)::INTEGER AS band, count(*) AS n_events,
    count(*) / sum(count(*)) OVER (PARTITION BY model_version) AS share, avg(confidence_score) AS mean_confidence,
    avg((predicted_class = truth)::INTEGER) AS accuracy
FROM labelled GROUP BY model_version, band
"""

CONFIDENT_ERRORS = f"""
WITH {_LABELLED_EVENTS_CTE}
SELECT model_version,
    (row_number() OVER (PARTITION BY model_version ORDER BY max(confidence_score) DESC, image_hash))::INTEGER
        AS position,
    image_hash, catalog_id, truth, max(confidence_score) AS max_confidence, count(*) AS n_errors
FROM labelled WHERE predicted_class != truth
GROUP BY model_version, image_hash, catalog_id, truth QUALIFY position <= 20
"""

LEARNING_CURVES = f"""
WITH {_SCORED_OUTPUTS_CTE}
SELECT run_id, epoch, split, count(*) FILTER (usable) AS n_usable, count(*) FILTER (NOT usable) AS n_unusable,
    avg(hit) FILTER (usable) AS accuracy, avg(loss) FILTER (usable) AS loss
FROM judged GROUP BY ALL
"""

ROC_AUC = f"""
WITH {_SCORED_OUTPUTS_CTE},
ranked AS (
    SELECT *, (rank() OVER by_margin + count(*) OVER by_margin) / 2 AS mid_rank
    FROM judged WHERE usable WINDOW by_margin AS (PARTITION BY run_id, epoch, split ORDER BY margin))
SELECT run_id, epoch, split, count(*) FILTER (label = 'electric') AS n_electric,
    count(*) FILTER (label = 'acoustic') AS n_acoustic,
    (sum(mid_rank) FILTER (label = 'electric') - n_electric * (n_electric + 1) / 2) / nullif(n_electric * n_acoustic, 0)
        AS auc
FROM ranked GROUP BY run_id, epoch, split
"""

BEST_RUNS = f"""
WITH {_SCORED_OUTPUTS_CTE},
epochs AS (
    SELECT run_id, epoch, avg(hit) FILTER (split = 'val') AS val_accuracy,
        avg(hit) FILTER (split = 'test') AS test_accuracy
    FROM judged WHERE usable GROUP BY ALL)
SELECT dataset_version, run_id, epoch, learning_rate, batch_size, val_accuracy, test_accuracy
FROM epochs JOIN training_runs USING (run_id)
WHERE run_status = 'FINISHED' AND dataset_version IS NOT NULL AND val_accuracy IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset_version ORDER BY val_accuracy DESC, run_id, epoch) = 1
"""

FINAL_RUN_METRICS = f"""
WITH {_SCORED_OUTPUTS_CTE},
final AS (SELECT * FROM judged WHERE usable AND split = 'val' QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id))
SELECT run_id, dataset_version,
    (SELECT count(*) FROM split_manifests m WHERE m.dataset_version = runs.dataset_version) AS manifest_rows, epoch,
    count(*) FILTER (predicted = 'electric' AND label = 'electric') AS tp,
    count(*) FILTER (predicted = 'electric' AND label = 'acoustic') AS fp,
    count(*) FILTER (predicted = 'acoustic' AND label = 'electric') AS fn,
    count(*) FILTER (predicted = 'acoustic' AND label = 'acoustic') AS tn,
    avg(hit) AS accuracy, tp / nullif(tp + fp, 0) AS precision_electric, tp / nullif(tp + fn, 0) AS recall_electric,
    avg(loss) AS loss
FROM training_runs runs LEFT JOIN final USING (run_id) GROUP BY run_id, dataset_version, epoch
"""
