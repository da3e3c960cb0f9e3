"""DuckDB reference SQL for the queries over published datasets."""

SPLIT_BALANCE = """
WITH labelled AS (SELECT DISTINCT dataset_version, unnest(['acoustic', 'electric']) AS label FROM split_manifests),
cells AS (SELECT *, unnest(['train', 'val', 'test']) AS split FROM labelled)
SELECT dataset_version, label, split, count(committed_at) AS n_lines, count(DISTINCT image_url) AS n_urls,
    n_lines / nullif(sum(count(committed_at)) OVER (PARTITION BY dataset_version, label), 0) AS share_of_label
FROM cells LEFT JOIN split_manifests USING (dataset_version, label, split) GROUP BY dataset_version, label, split
"""

VERSION_CHANGES = """
WITH steps AS (
    SELECT dataset_version, lag(dataset_version) OVER (ORDER BY min(committed_at), dataset_version) AS previous_version
    FROM split_manifests GROUP BY dataset_version QUALIFY previous_version IS NOT NULL),
images AS (
    SELECT dataset_version AS listed_in, image_url, list_sort(list_distinct(list(label))) AS label_set,
        list_sort(list_distinct(list(split))) AS split_set
    FROM split_manifests WHERE image_url IS NOT NULL GROUP BY ALL),
newer AS (SELECT * FROM steps JOIN images ON listed_in = dataset_version),
older AS (SELECT * FROM steps JOIN images ON listed_in = previous_version)
SELECT dataset_version, image_url, previous_version,
    CASE WHEN older.listed_in IS NULL THEN 'added' WHEN newer.listed_in IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    coalesce(newer.label_set != older.label_set, false) AS label_changed,
    coalesce(newer.split_set != older.split_set, false) AS split_changed
FROM newer FULL JOIN older USING (dataset_version, previous_version, image_url)
WHERE change_kind != 'changed' OR label_changed OR split_changed
"""

RESTORED_MANIFEST_ROWS = """
WITH lines AS (
    SELECT dataset_version, image_url, label, split, count(*) AS n_lines FROM split_manifests
    WHERE image_url IS NOT NULL AND label IN ('acoustic', 'electric') AND split IN ('train', 'val', 'test')
    GROUP BY ALL),
records AS (
    SELECT id, image_url, image_hash,
        if(image_hash IS NULL, (SELECT min(f.path) FROM image_files f WHERE f.path = c.path),
            (SELECT min(f.path) FROM image_files f WHERE sha256(content) = image_hash)) AS source_path
    FROM image_catalog c QUALIFY id = min(id) OVER (PARTITION BY image_url))
SELECT dataset_version, image_url, label, split, n_lines, id AS catalog_id,
    CASE WHEN id IS NULL THEN 'unknown' WHEN source_path IS NULL THEN 'missing'
        WHEN image_hash IS NULL THEN 'unverified' ELSE 'verified' END AS outcome,
    source_path,
    'splits/' || split || '/' || label || '/' || id
        || regexp_extract(lower(source_path), '[^/]([.](jpg|jpeg|png|webp))$', 1) AS restored_path
FROM lines LEFT JOIN records USING (image_url)
"""
