"""DuckDB SQL reference queries for ``intake``, excluding the file-parsing plans that SQL cannot express."""

REPORT_MANIFEST = """
SELECT file_id, period, file_name, file_name[1] AS family, file_name[2:3] AS country,
       string_split(file_name, '-')[2] AS account,
       if(contains(file_name, '.'), string_split(file_name, '.')[-1], NULL) AS extension,
       CASE WHEN extension IN ('csv', 'txt') AND try(decode(content)) IS NOT NULL THEN 'UTF-8'
            WHEN extension = 'csv' THEN if(country = 'JP', 'Shift_JIS', 'GBK') END AS encoding,
       octet_length(content) AS n_bytes
FROM report_files WHERE file_name[1] IN ('A', 'D', 'V', 'H', 'P')
"""

DUPLICATE_REPORT_FILES = """
SELECT file_id, period, file_name, first(file_id) OVER copies AS original_file_id, count(*) OVER copies AS n_files,
       period = first(period) OVER copies AS same_period
FROM report_files
WHERE regexp_matches(file_name, '^[ADVHP]') AND contains(file_name, '-') AND octet_length(content) > 0
WINDOW copies AS (PARTITION BY content, file_name[:3], string_split(file_name, '-')[2] ORDER BY modified_at, file_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY file_id != original_file_id
"""
