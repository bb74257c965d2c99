"""Expected results for the jobs in `streams`, as DuckDB SQL."""

from table_publish.jobs.shared_sql import (
    LATEST_MONTH,
    MAPPED_POSTING_COLUMNS,
    MAPPED_POSTINGS,
    LATEST_POSTING_REVISIONS,
)

APPENDED_POSTINGS = MAPPED_POSTINGS

ACCOUNTS_OF_LATEST_MONTH = f"""
    SELECT * REPLACE (acc_date_op::VARCHAR AS acc_date_op)
    FROM account_months WHERE mon = {LATEST_MONTH}
"""

ACTIVE_OPERATIONS = f"""
    SELECT {MAPPED_POSTING_COLUMNS} FROM ({LATEST_POSTING_REVISIONS}) winner WHERE winner.is_void IS NOT TRUE
"""

EXPORT_REQUESTS = """
    SELECT partition_id, table_id, spec, created_at,
           max(spec) OVER (
               PARTITION BY table_id ORDER BY created_at, partition_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS previous_spec
    FROM source_partitions WHERE NOT contains(spec, '__HIVE_DEFAULT_PARTITION__')
    QUALIFY previous_spec IS NULL OR spec > previous_spec
"""
