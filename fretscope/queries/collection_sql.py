"""DuckDB reference SQL for the queries over file names and hashes."""

from fretscope.queries.common_sql import IMAGE_SUFFIXES, suffix

_FILES_CTE = f"""files AS (
    SELECT *, string_split(path, '/') AS parts, parts[-1] AS name, array_to_string(parts[:-2], '/') AS folder,
        {suffix("name")} AS suffix, left(name, len(name) - len(suffix)) AS stem,
        regexp_matches(stem, '[a-zA-Z0-9_-]{{11}}-unsplash$') AS matched, if(matched, stem[-20:-10], stem) AS source_id,
        regexp_full_match(
            folder,
            '(raw/(unsplash|reddit|manufacturer_site|myself)|curated|splits/(train|val|test))/(acoustic|electric)'
        ) AS in_layout,
        if(in_layout, parts[1], NULL) AS stage
    FROM image_files)"""

LISTINGS = f"""
WITH {_FILES_CTE}
SELECT 'all' AS listing, path, length AS size_bytes FROM files
UNION ALL
SELECT 'raw_images', path, length FROM files WHERE starts_with(path, 'raw/') AND lower(suffix) IN {IMAGE_SUFFIXES}
UNION ALL
SELECT 'flat', path, length FROM files WHERE folder = 'raw/unsplash/electric' AND lower(suffix) = '.jpg'
"""

FOLDER_SIZES = f"""
WITH {_FILES_CTE},
parents AS (SELECT unnest(['raw/unsplash', 'raw/reddit', 'raw/manufacturer_site', 'raw/myself', 'curated',
    'splits/train', 'splits/val', 'splits/test']) AS parent),
expected AS (SELECT parent || unnest(['/acoustic', '/electric']) AS folder FROM parents)
SELECT folder, split_part(folder, '/', 1) AS stage, count(path) AS n_files,
    coalesce(sum(length), 0)::BIGINT AS total_bytes
FROM expected LEFT JOIN files USING (folder) GROUP BY folder
"""

LAYOUT_COLUMNS = f"""
WITH {_FILES_CTE}
SELECT path, name AS file_name, in_layout, stage, if(stage = 'raw', parts[2], NULL) AS source,
    if(stage = 'splits', parts[2], NULL) AS split, if(in_layout, parts[-2], NULL) AS label
FROM files
"""

NAME_PARTS = (
    f"WITH {_FILES_CTE} SELECT path, stem, suffix, matched, source_id FROM files"
)

SOURCE_ID_COLLISIONS = f"""
WITH {_FILES_CTE}
SELECT upper(parts[2]) AS source, source_id, count(*) AS n_files, count(DISTINCT content) AS n_contents,
    count(DISTINCT parts[3]) AS n_labels, min(path) AS first_path
FROM files WHERE stage = 'raw' AND lower(suffix) IN {IMAGE_SUFFIXES}
GROUP BY ALL HAVING n_files > 1
"""

SPLIT_VIOLATIONS = f"""
WITH {_FILES_CTE}
SELECT sha256(content) AS image_hash, count(*) FILTER (parts[2] = 'train') AS n_train,
    count(*) FILTER (parts[2] = 'val') AS n_val, count(*) FILTER (parts[2] = 'test') AS n_test,
    count(DISTINCT parts[2]) > 1 AS in_several_splits, count(DISTINCT parts[3]) > 1 AS label_conflict,
    content NOT IN (SELECT content FROM files WHERE stage = 'curated') AS not_curated
FROM files WHERE stage = 'splits'
GROUP BY content HAVING in_several_splits OR label_conflict OR not_curated
"""
