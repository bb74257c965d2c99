"""DuckDB SQL queries that define the expected results of the jobs in `databases`."""

from table_publish.jobs.shared_sql import (
    ACCOUNTS_AS_SERVED,
    LATEST_ACCOUNTS,
    LATEST_MONTH,
    union_main_and_backup,
)

ACCOUNTS_IN_DECLARED_TYPES = """
    SELECT * REPLACE (
        acc_date_op::VARCHAR AS acc_date_op, active_flag::BIGINT AS active_flag,
        avg_fl_age::DECIMAL(12, 2) AS avg_fl_age
    )
    FROM account_months
"""

TABLES_AFTER_TWO_REFRESHES = union_main_and_backup(LATEST_ACCOUNTS, ACCOUNTS_AS_SERVED)

_OVERRIDDEN_ACCOUNTS = """
    SELECT * REPLACE (
        nullif(mon, '') AS mon, acc_date_op::VARCHAR AS acc_date_op,
        active_flag <> 0 AS active_flag, avg_fl_age::DECIMAL(20, 0) AS avg_fl_age
    )
    FROM account_months
"""

TABLES_AFTER_DEBUG_RUN = f"""
    {union_main_and_backup(_OVERRIDDEN_ACCOUNTS, f"{_OVERRIDDEN_ACCOUNTS} WHERE mon = {LATEST_MONTH}")}
    UNION ALL SELECT 'staging', * FROM ({_OVERRIDDEN_ACCOUNTS})
"""

ACCOUNTS_WITH_BIGINT_FLAGS = f"""
    SELECT * REPLACE (
        active_flag::BIGINT AS active_flag, active_flag_end_mon::BIGINT AS active_flag_end_mon
    )
    FROM ({ACCOUNTS_AS_SERVED})
"""

LEDGER_COPY = "SELECT op_id, acc_id, amount, op_date FROM postings"

OBJECTS_AFTER_REFRESH = """
    SELECT 'accounts' AS object_name, 'publisher' AS owner, 'audit,reporting' AS readers,
           'accounts_by_age' AS indexes, count(*) AS row_count
    FROM account_months
    UNION ALL SELECT 'tmp_accounts', 'publisher', 'reporting', '', count(*) FROM account_months
    UNION ALL SELECT 'backup_accounts', 'publisher', 'reporting', '', count(*) FROM served_accounts
    UNION ALL SELECT 'active_accounts', NULL, '', '', count(*) FROM account_months
    WHERE active_flag = 1
"""
