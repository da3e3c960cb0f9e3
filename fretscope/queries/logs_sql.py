"""DuckDB SQL for the log queries."""

from fretscope.queries.common_sql import UNIQUE_EVENTS_CTE, UUID_PATTERN, utc_day


def _json_string(field: str) -> str:
    return f"if(json_type(body, '$.{field}') = 'VARCHAR', body ->> '$.{field}', NULL)"


def _json_integer(field: str) -> str:
    return f"if(json_type(body, '$.{field}') IN ('BIGINT', 'UBIGINT'), try_cast(body ->> '$.{field}' AS HUGEINT), NULL)"


def _json_number(field: str) -> str:
    is_number = f"json_type(body, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, try_cast(body ->> '$.{field}' AS DOUBLE), NULL)"


_VALIDATED_LOGS_CTE = f"""objects AS (
    SELECT *, if(json_valid(message) AND regexp_matches(message, '^\\s*[{{]'), message, NULL) AS body FROM event_logs),
fields AS (
    SELECT *, lower({_json_string("event_id")}) AS sent_event_id,
        if(regexp_matches({_json_string("image_capture_timestamp")}, 'T.*(Z|[+-][0-9:]+)$'),
            try_cast({_json_string("image_capture_timestamp")} AS TIMESTAMPTZ), NULL) AS ts,
        {_json_string("predicted_class")} AS predicted_class, {_json_string("image_hash")} AS image_hash,
        {_json_number("confidence_score")} AS confidence, {_json_number("inference_latency_ms")} AS latency
    FROM objects),
checked AS (
    SELECT *, if(body IS NULL, ['message'], list_filter([
        if({_json_number("all_class_probabilities.acoustic")} BETWEEN 0 AND 1
            AND {_json_number("all_class_probabilities.electric")} BETWEEN 0 AND 1
            AND (NOT json_exists(body, '$.all_class_probabilities.not_guitar')
                OR {_json_number("all_class_probabilities.not_guitar")} BETWEEN 0 AND 1), NULL, 'all_class_probabilities'),
        if(confidence BETWEEN 0 AND 1, NULL, 'confidence_score'),
        if(NOT json_exists(body, '$.event_id') OR regexp_full_match(sent_event_id, '{UUID_PATTERN}'), NULL, 'event_id'),
        if(ts IS NOT NULL, NULL, 'image_capture_timestamp'),
        if({_json_integer("image_file_size_bytes")} >= 0, NULL, 'image_file_size_bytes'),
        if({_json_string("image_filename")} IS NOT NULL, NULL, 'image_filename'),
        if({_json_string("image_format")} IS NOT NULL, NULL, 'image_format'),
        if(image_hash IS NOT NULL, NULL, 'image_hash'),
        if({_json_integer("image_height_px")} >= 1, NULL, 'image_height_px'),
        if({_json_integer("image_width_px")} >= 1, NULL, 'image_width_px'),
        if(latency >= 0 AND NOT isnan(latency), NULL, 'inference_latency_ms'),
        if({_json_string("model_version")} IS NOT NULL, NULL, 'model_version'),
        if(NOT json_exists(body, '$.num_channels') OR {_json_integer("num_channels")} BETWEEN 1 AND 4, NULL, 'num_channels'),
        if(predicted_class IN ('acoustic', 'electric'), NULL, 'predicted_class'),
        if(regexp_full_match({_json_string("session_id")}, '{UUID_PATTERN}'), NULL, 'session_id')
    ], lambda name: name IS NOT NULL)) AS violations
    FROM fields)"""


def _deduplicated_logs_cte(condition: str) -> str:
    return f"""{_VALIDATED_LOGS_CTE},
kept AS (
    SELECT *, {utc_day("ts")} AS day FROM checked WHERE len(violations) = 0 AND {condition}
    QUALIFY sent_event_id IS NULL OR log_id = min(log_id) OVER (PARTITION BY sent_event_id))"""


_FITS_EVENT_SCHEMA = f"""greatest({_json_integer("image_width_px")}, {_json_integer("image_height_px")}) < {2**31}
    AND {_json_integer("image_file_size_bytes")} < {2**63}"""

DEDUPLICATED_LOGS_CTE = _deduplicated_logs_cte("true")

LINE_VIOLATIONS = f"WITH {_VALIDATED_LOGS_CTE} SELECT log_id, len(violations) = 0 AS is_valid, violations FROM checked"

ERROR_RATES = f"""
WITH {_VALIDATED_LOGS_CTE}
SELECT {utc_day("received_at")} AS day,
    coalesce(list_filter(string_split(ddtags, ','), lambda tag: starts_with(tag, 'env:'))[1][5:], 'unknown') AS env,
    count(*) AS n_lines, count(*) FILTER (len(violations) > 0) AS n_invalid,
    count(*) FILTER (body IS NULL) AS n_unparsed, n_invalid / n_lines AS error_rate, error_rate > 0.25 AS alert
FROM checked GROUP BY 1, 2
"""

PRODUCTION_CONFIDENCE = f"""
WITH {DEDUPLICATED_LOGS_CTE},
production AS (SELECT * FROM kept WHERE list_contains(string_split(ddtags, ','), 'env:prod')),
trend AS (
    SELECT DISTINCT day, count(*) OVER (PARTITION BY day) AS n_events, count(*) OVER recent AS rolling_n,
        avg(confidence::DECIMAL(38, 18)) OVER recent AS rolling_mean, rolling_mean < 0.84 AS below
    FROM production WINDOW recent AS (ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING))
SELECT *, below AND NOT lag(below, 1, false) OVER (ORDER BY day) AS alert_raised FROM trend
"""

MERGE_REPORT = f"""
WITH {_deduplicated_logs_cte(_FITS_EVENT_SCHEMA)}, {UNIQUE_EVENTS_CTE}
SELECT coalesce(stored.day, kept.day) AS day, count(event_id) AS n_stored,
    count(event_id) FILTER (log_id IS NOT NULL) AS n_matched, count(*) FILTER (event_id IS NULL) AS n_added,
    avg(coalesce(confidence_score, confidence)) AS mean_confidence
FROM unique_events stored FULL JOIN kept ON event_id = sent_event_id GROUP BY 1
"""

PREDICTION_RECORDS = f"""
WITH {UNIQUE_EVENTS_CTE}
SELECT event_id, day AS record_date, image_capture_timestamp AS ts, predicted_class, confidence_score AS confidence,
    image_hash, input_method
FROM unique_events
"""
