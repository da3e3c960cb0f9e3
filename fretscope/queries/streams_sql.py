"""DuckDB SQL for the expected output of the streaming jobs after their final batch."""

from fretscope.queries import events_sql
from fretscope.queries.common_sql import UNIQUE_EVENTS_CTE
from fretscope.queries.logs_sql import DEDUPLICATED_LOGS_CTE

_WINDOWED_EVENTS_CTE = f"""{UNIQUE_EVENTS_CTE},
aged AS (SELECT *, day - unnest(range(7))::INTEGER AS first_day FROM unique_events),
windowed AS (
    SELECT *, to_timestamp(epoch(first_day)) AS window_start, to_timestamp(epoch(first_day + 7)) AS window_end
    FROM aged)"""

STORED_RECORDS = f"""
WITH {DEDUPLICATED_LOGS_CTE}
SELECT log_id, sent_event_id, day AS record_date, ts, predicted_class, confidence, image_hash FROM kept
"""

LIVE_SESSIONS = (
    f"SELECT * EXCLUDE (n_images, n_electric) FROM ({events_sql.SESSION_SUMMARIES})"
)

SLIDING_WINDOWS = f"""
WITH {_WINDOWED_EVENTS_CTE}
SELECT model_version, window_start, window_end, count(*) AS n_events, avg(confidence_score) AS mean_confidence
FROM windowed GROUP BY ALL
"""

WINDOW_ALERTS = f"""
WITH {_WINDOWED_EVENTS_CTE},
on_time AS (SELECT * FROM windowed WHERE logged_at <= image_capture_timestamp + INTERVAL 1 HOUR)
SELECT window_start, window_end, count(*) AS n_events, avg(confidence_score) AS mean_confidence
FROM on_time WHERE window_end + INTERVAL 1 HOUR <= (SELECT max(image_capture_timestamp) FROM on_time)
GROUP BY ALL HAVING mean_confidence < 0.84
"""
