"""Expected results for the jobs in `refreshes`, as DuckDB SQL."""

from table_publish.jobs.shared_sql import (
    ACCOUNTS_AS_SERVED,
    LATEST_ACCOUNTS,
    SERVED_ACCOUNTS,
    count_by_role_and_month,
    union_main_and_backup,
    nullify_empty_month,
)

TABLES_AFTER_REFRESH = union_main_and_backup(ACCOUNTS_AS_SERVED, SERVED_ACCOUNTS)

TABLES_AFTER_LATEST_MONTH = union_main_and_backup(LATEST_ACCOUNTS, SERVED_ACCOUNTS)

PARTITIONED_TABLES_AFTER_REFRESH = f"""
    SELECT *, 'inn|acc_date_op|acc_id|acc_num|active_flag|active_flag_end_mon|avg_fl_age'
              || '|avg_fl_age_group|mon' AS target_columns
    FROM ({nullify_empty_month(TABLES_AFTER_REFRESH)})
"""

DAYS_AFTER_EACH_EXPORT = """
    SELECT export_no, table_role, op_date::VARCHAR AS op_date, count(*) AS row_count
    FROM postings JOIN (
        VALUES (1, 'main', TIMESTAMP '2024-11-01'),
               (2, 'main', TIMESTAMP '2024-12-01'), (2, 'backup', TIMESTAMP '2024-11-01'),
               (3, 'main', TIMESTAMP 'infinity'), (3, 'backup', TIMESTAMP '2024-12-01')
    ) held (export_no, table_role, known_at) ON loaded_at < known_at
    GROUP BY ALL
"""

MONTHS_AROUND_RESTORE = f"""
    SELECT 'refreshed' AS stage, * FROM ({count_by_role_and_month(TABLES_AFTER_LATEST_MONTH)})
    UNION ALL
    SELECT 'restored', * FROM ({count_by_role_and_month(union_main_and_backup(SERVED_ACCOUNTS, SERVED_ACCOUNTS))})
"""

DISTINCT_SERVED_ACCOUNTS = "SELECT DISTINCT * FROM served_accounts"

ROWS_ADDED_AND_REMOVED = f"""
    SELECT *, 'added' AS change_kind, count(*) AS copies
    FROM ({ACCOUNTS_AS_SERVED} EXCEPT ALL {SERVED_ACCOUNTS}) GROUP BY ALL
    UNION ALL
    SELECT *, 'removed', count(*)
    FROM ({SERVED_ACCOUNTS} EXCEPT ALL {ACCOUNTS_AS_SERVED}) GROUP BY ALL
"""

_NON_NULL_COUNTS_TEMPLATE = """
    UNPIVOT (SELECT count(COLUMNS(*)) FROM ({})) ON COLUMNS(*) INTO NAME column_name VALUE {}
"""

AUDIT_FINDINGS = f"""
    WITH staged AS (
        SELECT 'whole_table' AS attempt, (SELECT count(*) FROM account_months) AS staged_rows, *
        FROM ({_NON_NULL_COUNTS_TEMPLATE.format(ACCOUNTS_AS_SERVED, "staged_filled")})
        UNION ALL
        SELECT 'latest_partition', (SELECT count(*) FROM ({LATEST_ACCOUNTS})), *
        FROM ({_NON_NULL_COUNTS_TEMPLATE.format(LATEST_ACCOUNTS, "staged_filled")})
    ), findings AS (
        SELECT *, staged_filled * 10 >= main_filled * 9 AS passed,
               bool_and(passed) OVER (PARTITION BY attempt) AS published
        FROM staged JOIN ({_NON_NULL_COUNTS_TEMPLATE.format(SERVED_ACCOUNTS, "main_filled")}) USING (column_name)
    )
    SELECT attempt, column_name, main_filled, staged_filled, passed, published,
           if(published, staged_rows, (SELECT count(*) FROM served_accounts)) AS final_rows
    FROM findings
"""

CONCURRENT_READ_RESULTS = """
    SELECT layout, refreshes, (SELECT count(*) FROM served_accounts) AS first_rows,
           (SELECT count(*) FROM account_months) AS last_rows, 0::BIGINT AS torn_reads
    FROM (VALUES ('plain'), ('partitioned')) targets (layout),
         (VALUES (true), (false)) readers (refreshes)
"""
