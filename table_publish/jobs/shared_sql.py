"""DuckDB SQL fragments shared by the expected-result queries of several jobs."""


def get_run_parameter(column: str) -> str:
    """Build SQL that returns a trimmed run parameter, or null if it is unset."""
    trimmed = trim_whitespace(column)
    return f"CASE WHEN lower({trimmed}) NOT IN ('', 'empty') THEN {trimmed} END"


def trim_whitespace(expr: str) -> str:
    """Build SQL that trims leading and trailing ASCII whitespace from `expr`."""
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def union_main_and_backup(main_query: str, backup_query: str) -> str:
    """Build SQL that unions two queries, setting `table_role` to 'main' or 'backup'."""
    return f"""
        SELECT 'main' AS table_role, * FROM ({main_query})
        UNION ALL SELECT 'backup', * FROM ({backup_query})
    """


def nullify_empty_month(query: str) -> str:
    """Build SQL that converts an empty month to null, as a table partitioned by month does."""
    return f"SELECT * REPLACE (nullif(mon, '') AS mon) FROM ({query})"


def count_by_role_and_month(query: str) -> str:
    """Build SQL that counts rows and active accounts per table role and month."""
    return f"""
        SELECT table_role, mon, count(*) AS row_count,
               count(*) FILTER (active_flag = 1) AS active_rows
        FROM ({query}) GROUP BY ALL
    """


# Cast decimals via VARCHAR, since a direct cast does not always give the nearest double.
MAPPED_POSTING_COLUMNS = """
    op_id, revision::INT AS revision, inn, acc_id, op_ts::VARCHAR AS op_ts,
    loaded_at::VARCHAR AS loaded_at, amount::VARCHAR::DOUBLE AS amount, currency, channel,
    op_kind::VARCHAR AS op_kind, is_void::VARCHAR AS is_void, purpose, op_date::VARCHAR AS op_date
"""

MAPPED_POSTINGS = f"SELECT {MAPPED_POSTING_COLUMNS} FROM postings"

LATEST_POSTING_REVISIONS = """
    SELECT * FROM postings
    QUALIFY row_number() OVER (PARTITION BY op_id ORDER BY revision DESC, loaded_at DESC) = 1
"""

MAPPED_FEATURES = """
    SELECT company_id, staff_cnt::INT AS staff_cnt, op_cnt, turnover,
           risk_grade::VARCHAR AS risk_grade, active_share::DOUBLE AS active_share,
           credit_limit::VARCHAR::DOUBLE AS credit_limit, avg_fl_age,
           avg_balance::VARCHAR::DOUBLE AS avg_balance, branch_cnt::VARCHAR::DOUBLE AS branch_cnt,
           yr, mon
    FROM company_features
"""

SERVED_ACCOUNTS = "SELECT * FROM served_accounts"

ACCOUNTS_AS_SERVED = """
    SELECT * REPLACE (acc_date_op::VARCHAR AS acc_date_op, avg_fl_age::BIGINT AS avg_fl_age)
    FROM account_months
"""

LATEST_MONTH = "(SELECT max(mon) FROM account_months WHERE mon <> '')"

LATEST_ACCOUNTS = f"{ACCOUNTS_AS_SERVED} WHERE mon = {LATEST_MONTH}"
