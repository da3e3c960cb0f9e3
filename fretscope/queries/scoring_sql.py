"""DuckDB SQL for the scoring queries that do not require image decoding."""

from fretscope.queries.common_sql import IMAGE_SUFFIXES, suffix

_DECISION_COLUMNS = """round(1 / (1 + exp(margin)), 4) AS acoustic, round(1 / (1 + exp(-margin)), 4) AS electric,
    CASE WHEN acoustic >= electric THEN 'acoustic' WHEN acoustic < electric THEN 'electric' END AS predicted_class,
    greatest(acoustic, electric) AS confidence"""

SELECTED_INPUTS = f"""
SELECT DISTINCT submission_id,
    CASE WHEN upload_bytes IS NULL THEN 'none'
        WHEN coalesce(lower({suffix("upload_name")}), '') NOT IN {IMAGE_SUFFIXES} THEN 'bad_type'
        WHEN octet_length(upload_bytes) > 5242880 THEN 'too_large' ELSE 'admitted' END AS upload_state,
    CASE WHEN camera_bytes IS NOT NULL THEN 'camera' WHEN upload_state = 'admitted' THEN 'upload' END AS input_method,
    octet_length(CASE input_method WHEN 'camera' THEN camera_bytes WHEN 'upload' THEN upload_bytes END) AS chosen_size
FROM submissions
"""

HEAD_DECISIONS = f"""
WITH margins AS (
    SELECT image_id, model_version,
        CASE WHEN len(features) = 64 AND len(list_filter(features, lambda x: isfinite(x))) = 64
            THEN fc_bias[2]::DOUBLE - fc_bias[1]
                + list_sum([features[i]::DOUBLE * (fc_weight[64 + i]::DOUBLE - fc_weight[i]) FOR i IN range(1, 65)])
        END AS margin
    FROM image_features JOIN model_weights ON input_kind = 'features')
SELECT image_id, model_version, {_DECISION_COLUMNS} FROM margins
"""

LOGIT_DECISIONS = f"""
WITH margins AS (
    SELECT DISTINCT output_id, elapsed_s,
        if(len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2]), logits[2]::DOUBLE - logits[1], NULL)
            AS margin
    FROM run_outputs)
SELECT output_id, {_DECISION_COLUMNS}, upper(predicted_class[1]) || predicted_class[2:] AS display_class,
    round((confidence * 100)::VARCHAR::DECIMAL(38, 20), 1) || '%' AS display_confidence,
    if(isfinite(elapsed_s), round(elapsed_s, 4) * 1000, NULL) AS latency_ms
FROM margins
"""
