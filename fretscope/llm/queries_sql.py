"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), following AS (
    SELECT is_item, id, place, n_words,
           list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM texts)
), windows AS (
    SELECT id AS item_id, ahead FROM following WHERE is_item AND len(ahead) = least(n_words, 10)
), hits AS (
    SELECT id, item_id, unnest(range(place, place + len(windows.ahead))) AS place
    FROM (SELECT id, place, ahead[:size] AS ahead
          FROM following, (SELECT DISTINCT len(ahead) AS size FROM windows) WHERE NOT is_item)
    JOIN windows USING (ahead)
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (id)
WHERE NOT is_item
"""

INFILLING_EXAMPLES = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n,
           [('0x' || substr(sha256('1:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN n = 0 OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT *, '<P>' || substr(text, 1, low) AS head, '<M>' || substr(text, low + 1, high - low) AS middle,
           '<S>' || substr(text, high + 1) AS tail
    FROM cut
)
SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars,
       if(form = 'plain', NULL, high - low) AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN head || tail || middle
                        ELSE tail || head || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""

_NEAREST_CENTROIDS = """
nearest{0} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance
    FROM components JOIN centroids{0} USING (axis)
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""

_MOVED_CENTROIDS = """
centroids{1} AS MATERIALIZED (
    SELECT cluster, axis, coalesce((total - (total % n + n) % n) // n, centre)::BIGINT AS centre
    FROM centroids{0} LEFT JOIN (
        SELECT cluster, axis, sum(x) AS total, count(*) AS n FROM components JOIN nearest{0} USING (vec_id) GROUP BY ALL
    ) USING (cluster, axis)
)"""

EMBEDDING_CLUSTERS = f"""
WITH kept AS (
    SELECT * FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), components AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS axis, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM kept
), centroids0 AS (
    SELECT cluster, axis, x AS centre
    FROM (SELECT vec_id, row_number() OVER (ORDER BY sha256('1:' || vec_id))::INTEGER - 1 AS cluster FROM kept)
    JOIN components USING (vec_id)
    WHERE cluster < 16
), {", ".join(f"{_NEAREST_CENTROIDS}, {_MOVED_CENTROIDS}".format(i, i + 1) for i in range(3))},
{_NEAREST_CENTROIDS.format(3)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM nearest3 JOIN (
    SELECT cluster, sha256(string_agg(centre, ',' ORDER BY axis)) AS centroid_sha256 FROM centroids3 GROUP BY cluster
) USING (cluster)
"""
