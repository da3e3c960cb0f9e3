"""DuckDB SQL for event aggregations and confidence trends."""

from fretscope.queries.common_sql import UNIQUE_EVENTS_CTE

_DAILY_CONFIDENCE_CTE = f"""{UNIQUE_EVENTS_CTE},
trend AS (
    SELECT model_version, day, count(*) AS n_events, avg(confidence_score) AS mean_confidence,
        (sum(count(*)) OVER recent)::BIGINT AS rolling_n,
        sum(sum(confidence_score)) OVER recent / rolling_n AS rolling_mean
    FROM unique_events GROUP BY model_version, day
    WINDOW recent AS (PARTITION BY model_version ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING))"""

CLASS_SCORES = f"""
WITH {UNIQUE_EVENTS_CTE},
scores AS (
    SELECT event_id, predicted_class, unnest(['acoustic', 'electric', 'not_guitar']) AS class_name,
        unnest([p.acoustic, p.electric, p.not_guitar]) AS score
    FROM (SELECT *, all_class_probabilities AS p FROM unique_events))
SELECT event_id, class_name, score, class_name = predicted_class AS is_predicted FROM scores
"""

INCONSISTENT_EVENTS = f"""
WITH {UNIQUE_EVENTS_CTE}
SELECT event_id, model_version, abs(p.acoustic + p.electric + p.not_guitar - 1) > 0.001 AS bad_sum,
    predicted_class != if(p.electric > p.acoustic, 'electric', 'acoustic') AS bad_class,
    abs(confidence_score - if(predicted_class = 'electric', p.electric, p.acoustic)) > 1e-9 AS bad_confidence
FROM (SELECT *, all_class_probabilities AS p FROM unique_events)
WHERE bad_sum OR bad_class OR bad_confidence
"""

FIRST_EVENT_PER_IMAGE = f"""
WITH {UNIQUE_EVENTS_CTE}
SELECT image_hash, event_id, image_capture_timestamp, model_version, predicted_class, confidence_score,
    count(*) OVER image AS n_events, count(DISTINCT session_id) OVER image AS n_sessions
FROM unique_events WINDOW image AS (PARTITION BY image_hash)
QUALIFY row_number() OVER (image ORDER BY image_capture_timestamp, event_id) = 1
"""

SESSION_SUMMARIES = f"""
WITH {UNIQUE_EVENTS_CTE}
SELECT session_id, count(*) AS n_events, count(DISTINCT image_hash) AS n_images,
    count(*) FILTER (predicted_class = 'electric') AS n_electric,
    min(image_capture_timestamp) AS first_at, max(image_capture_timestamp) AS last_at,
    avg(confidence_score) AS mean_confidence, max(inference_latency_ms) AS max_latency_ms,
    last(predicted_class ORDER BY image_capture_timestamp, event_id) AS last_class
FROM unique_events GROUP BY session_id
"""

METRICS_BY_FIELD = f"""
WITH {UNIQUE_EVENTS_CTE},
fields AS (
    SELECT *,
        unnest(['model_version', 'predicted_class', 'image_format', 'num_channels', 'input_method']) AS field_name,
        unnest([model_version, predicted_class, image_format, num_channels::VARCHAR, input_method]) AS value
    FROM unique_events)
SELECT field_name, coalesce(value, 'unknown') AS field_value, count(*) AS n_events,
    avg(confidence_score) AS mean_confidence, avg(inference_latency_ms) AS mean_latency_ms,
    max(inference_latency_ms) AS max_latency_ms
FROM fields GROUP BY ALL
"""

FREQUENT_IMAGES = f"""
WITH {UNIQUE_EVENTS_CTE}
SELECT image_hash, count(*) AS est_events, count(*) / sum(count(*)) OVER () AS est_share
FROM unique_events GROUP BY image_hash QUALIFY est_share >= 0.005
"""

VERSION_AGREEMENT = """
WITH verdicts AS (
    SELECT image_hash, model_version, last(predicted_class ORDER BY image_capture_timestamp, event_id) AS verdict
    FROM inference_events GROUP BY ALL)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS n_shared,
    count(*) FILTER (a.verdict = 'acoustic' AND b.verdict = 'electric') AS n_to_electric,
    count(*) FILTER (a.verdict = 'electric' AND b.verdict = 'acoustic') AS n_to_acoustic,
    avg((a.verdict = b.verdict)::INTEGER) AS agreement
FROM verdicts a JOIN verdicts b ON a.image_hash = b.image_hash AND a.model_version < b.model_version
GROUP BY ALL
"""

ROLLING_CONFIDENCE_PER_EVENT = f"""
WITH {UNIQUE_EVENTS_CTE}
SELECT event_id, model_version, image_capture_timestamp, count(*) OVER recent AS rolling_n,
    avg(confidence_score) OVER recent AS rolling_mean
FROM unique_events
WINDOW recent AS (PARTITION BY model_version ORDER BY epoch_us(image_capture_timestamp) RANGE 604800000000 PRECEDING)
"""

ROLLING_CONFIDENCE_PER_DAY = f"WITH {_DAILY_CONFIDENCE_CTE} SELECT * FROM trend"

ALERT_EPISODES = f"""
WITH {_DAILY_CONFIDENCE_CTE},
spells AS (
    SELECT *, (SELECT min(day) FROM trend later
        WHERE later.model_version = low.model_version AND later.day > low.day AND later.rolling_mean >= 0.84)
        AS recovered_on
    FROM trend low WHERE rolling_mean < 0.84)
SELECT model_version, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
    sum(n_events)::BIGINT AS n_events, min(rolling_mean) AS lowest_mean, recovered_on
FROM spells GROUP BY model_version, recovered_on
"""

WEEKLY_DRIFT = f"""
WITH {UNIQUE_EVENTS_CTE},
banded AS (SELECT *, date_trunc('week', day)::DATE AS week_start, unnest(range(10)) AS band FROM unique_events),
shares AS (
    SELECT model_version, week_start, band, count(*) AS n_events,
        avg((predicted_class = 'electric')::INTEGER) AS electric_share,
        (count(*) FILTER (least(floor(confidence_score * 10), 9) = band) + 0.5) / (n_events + 5) AS a
    FROM banded GROUP BY model_version, week_start, band),
compared AS (SELECT *, first(a) OVER (PARTITION BY model_version, band ORDER BY week_start) AS b FROM shares)
SELECT model_version, week_start, n_events, electric_share, sum((a - b) * ln(a / b)) AS drift FROM compared GROUP BY ALL
"""
