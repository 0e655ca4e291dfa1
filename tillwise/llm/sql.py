"""DuckDB reference queries that tests use to verify the jobs expressible in SQL."""

from tillwise.llm.jobs import URL_RULES

URL_VERDICTS = f"""
WITH rules(verdict, suffix, prefix) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, suffix || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN LATERAL (
    FROM rules WHERE ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
    ORDER BY length(suffix || prefix) DESC LIMIT 1) ON true
"""
