"""DuckDB reference SQL for the catalog queries."""

from fretscope.queries.common_sql import UUID_PATTERN, parse_catalog_timestamp

_TYPED_CTE = f"""typed AS (
    SELECT * REPLACE ({parse_catalog_timestamp("acquired_at")} AS acquired_at, {parse_catalog_timestamp("ingested_at")} AS ingested_at)
    FROM image_catalog)"""


def _is_valid_timestamp(column: str) -> str:
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
    )
    return f"regexp_full_match({column}, '{pattern}') AND {parse_catalog_timestamp(column)} IS NOT NULL"


_CHECKED_CTE = f"""checked AS (
    SELECT *, list_filter([
        if({_is_valid_timestamp("acquired_at")}, NULL, 'acquired_at'),
        if(filesize_bytes IS NOT NULL, NULL, 'filesize_bytes'),
        if(height IS NOT NULL, NULL, 'height'),
        if({_is_valid_timestamp("ingested_at")}, NULL, 'ingested_at'),
        if(internal_id IS NULL OR regexp_full_match(internal_id, '{UUID_PATTERN}'), NULL, 'internal_id'),
        if(label IN ('acoustic', 'electric'), NULL, 'label'),
        if(original_filename IS NOT NULL, NULL, 'original_filename'),
        if(source IN ('UNSPLASH', 'REDDIT', 'MANUFACTURER_SITE', 'MYSELF'), NULL, 'source'),
        if(width IS NOT NULL, NULL, 'width')], lambda name: name IS NOT NULL) AS violations
    FROM catalog_inserts)"""

# Each iteration accepts the pending records with the lowest seq for both keys, and drops those that conflict with them.
# A null key is replaced with the record's own seq, so it never matches another record.
_DECIDED_CTE = f"""RECURSIVE {_CHECKED_CTE},
offers AS (
    SELECT *, len(violations) = 0 AS is_valid,
        EXISTS (FROM image_catalog c WHERE c.internal_id = lower(r.internal_id))
        OR EXISTS (FROM image_catalog c WHERE c.source = r.source AND c.source_id = r.source_id) AS is_held
    FROM checked r),
turns(seq, internal_key, source_key, is_taken) AS (
    SELECT seq, coalesce(lower(internal_id), seq::TEXT), coalesce(source || '/' || source_id, seq::TEXT), false
    FROM offers WHERE is_valid AND NOT is_held
    UNION ALL
    SELECT * FROM (
        SELECT seq, internal_key, source_key,
            seq = least(min(seq) OVER (PARTITION BY internal_key), min(seq) OVER (PARTITION BY source_key)) AS is_first
        FROM turns WHERE NOT is_taken)
    QUALIFY is_first OR NOT (
        bool_or(is_first) OVER (PARTITION BY internal_key) OR bool_or(is_first) OVER (PARTITION BY source_key))),
numbered AS (
    SELECT seq, (SELECT coalesce(max(id), 0) FROM image_catalog) + row_number() OVER (ORDER BY seq) AS id
    FROM turns WHERE is_taken),
decided AS (
    SELECT *, CASE WHEN NOT is_valid THEN 'invalid' WHEN id IS NULL THEN 'skipped' ELSE 'inserted' END AS outcome
    FROM offers LEFT JOIN numbered USING (seq))"""

TYPED_RECORDS = f"""
WITH {_TYPED_CTE}
SELECT * EXCLUDE (path, image_hash),
    replace(strftime(make_timestamp(epoch_us(ingested_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
        AS ingested_iso,
    'raw/' || lower(source) || '/' || lower(label) || '/' || original_filename AS raw_path
FROM typed
"""

PAGES = f"""
WITH {_TYPED_CTE},
listings(listing, wanted_source, wanted_label, skipped, kept) AS (VALUES
    ('newest', NULL, NULL, 0, 100), ('page', 'UNSPLASH', 'electric', 20, 50),
    ('rest', NULL, 'acoustic', 10, NULL), ('none', 'REDDIT', NULL, 0, 0))
SELECT listing, row_number() OVER (PARTITION BY listing ORDER BY ingested_at DESC, id DESC) AS position,
    id, internal_id, source, label, ingested_at
FROM listings JOIN typed ON source = coalesce(wanted_source, source) AND label = coalesce(wanted_label, label)
QUALIFY position > skipped AND (kept IS NULL OR position <= skipped + kept)
"""

INTERNAL_ID_LOOKUPS = """
SELECT request_id, id IS NOT NULL AS found, id, c.source, label, c.source_id, image_url, original_filename
FROM catalog_requests r LEFT JOIN image_catalog c ON c.internal_id = lower(r.internal_id)
WHERE request_kind = 'get_by_internal_id'
"""

SOURCE_ID_LOOKUPS = """
SELECT request_id, id IS NOT NULL AS found, id, c.internal_id, label, image_url, original_filename
FROM catalog_requests r LEFT JOIN image_catalog c USING (source, source_id)
WHERE request_kind = 'get_by_source_id'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY id) = 1
"""

COUNTS_BY_FILTER = """
WITH sources AS (SELECT unnest(['any', 'UNSPLASH', 'REDDIT', 'MANUFACTURER_SITE', 'MYSELF']) AS source_filter),
filters AS (SELECT *, unnest(['any', 'acoustic', 'electric']) AS label_filter FROM sources)
SELECT source_filter, label_filter, count(id) AS n_images
FROM filters LEFT JOIN image_catalog ON source_filter IN ('any', source) AND label_filter IN ('any', label)
GROUP BY ALL
"""

CLASS_BALANCE = """
SELECT label, count(id) AS n_images,
    count(DISTINCT image_hash) + count(id) FILTER (image_hash IS NULL) AS n_distinct,
    n_images / nullif((SELECT count(*) FROM image_catalog), 0) AS share, greatest(250 - n_distinct, 0) AS shortfall
FROM (VALUES ('acoustic'), ('electric')) AS wanted(label) LEFT JOIN image_catalog USING (label)
GROUP BY label
"""

DAILY_GROWTH = f"""
WITH {_TYPED_CTE}
SELECT label, timezone('Asia/Tokyo', ingested_at)::DATE AS tokyo_day, count(*) AS n_images,
    sum(filesize_bytes)::BIGINT AS total_bytes,
    (sum(count(*)) OVER (PARTITION BY label ORDER BY tokyo_day))::BIGINT AS running_images
FROM typed GROUP BY label, tokyo_day
"""

DUPLICATE_CONTENT = f"""
WITH {_TYPED_CTE}
SELECT id, image_hash, count(*) OVER copies AS n_copies,
    first(id) OVER (copies ORDER BY ingested_at, id) AS keep_id, id = keep_id AS is_kept,
    count(DISTINCT label) OVER copies > 1 AS label_conflict
FROM typed WHERE image_hash IS NOT NULL
WINDOW copies AS (PARTITION BY image_hash)
QUALIFY n_copies > 1
"""

FILE_STATES = """
SELECT path, id, CASE WHEN content IS NULL THEN 'missing'
    WHEN length != filesize_bytes OR image_hash != sha256(content) THEN 'changed' ELSE 'ok' END AS state
FROM image_catalog LEFT JOIN image_files USING (path) WHERE path IS NOT NULL
UNION ALL
SELECT path, NULL, 'uncatalogued' FROM image_files ANTI JOIN image_catalog USING (path) WHERE starts_with(path, 'raw/')
"""

RECORD_VIOLATIONS = f"WITH {_CHECKED_CTE} SELECT seq, len(violations) = 0 AS is_valid, violations FROM checked"

INSERT_OUTCOMES = f"WITH {_DECIDED_CTE} SELECT seq, outcome, id FROM decided"

BATCH_STATISTICS = f"""
WITH {_DECIDED_CTE}
SELECT batch_id, count(*) AS offered, count(id) AS inserted, count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (NOT is_valid) AS invalid, count(*) FILTER (is_valid AND is_held) AS skipped_by_catalog
FROM decided GROUP BY batch_id
"""

CATALOG_AFTER_INSERTS = f"""
WITH {_DECIDED_CTE}
SELECT id, seq, lower(internal_id) AS given_internal_id, source, source_id, label, original_filename
FROM decided WHERE outcome = 'inserted'
UNION ALL
SELECT id, NULL, lower(internal_id), source, source_id, label, original_filename FROM image_catalog
"""

KEY_CONFLICTS = f"""
WITH {_CHECKED_CTE},
held AS (
    SELECT seq,
        (SELECT min(id) FROM image_catalog c WHERE c.internal_id = lower(r.internal_id)) AS internal_id_holder,
        (SELECT min(id) FROM image_catalog c WHERE c.source = r.source AND c.source_id = r.source_id)
            AS source_id_holder
    FROM checked r WHERE len(violations) = 0)
SELECT seq, coalesce(internal_id_holder, source_id_holder) IS NULL AS accepted, internal_id_holder, source_id_holder
FROM held
"""

DELETE_OUTCOMES = """
SELECT request_id, c.id IS NOT NULL AND request_id = min(request_id) OVER (PARTITION BY c.id) AS deleted,
    if(deleted, c.id, NULL) AS id
FROM catalog_requests r LEFT JOIN image_catalog c ON c.internal_id = lower(r.internal_id)
WHERE request_kind = 'delete'
"""
