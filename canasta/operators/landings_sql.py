"""Reference SQL (DuckDB) for the landings reports."""

RELAND_AUDIT_SQL = """
SELECT source_file, coalesce(list_sort(list(DISTINCT sender) FILTER (sender IS NOT NULL)), []) AS senders,
       count(*) AS landings, list_sort(list(DISTINCT landed_path)) AS landed_paths, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at, count(DISTINCT lower(content_md5)) AS versions
FROM file_landings WHERE source_file IS NOT NULL GROUP BY source_file
"""
