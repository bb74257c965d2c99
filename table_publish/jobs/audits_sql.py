"""DuckDB SQL queries that define the expected results of the jobs in `audits`."""

from table_publish.jobs.shared_sql import ACCOUNTS_AS_SERVED, SERVED_ACCOUNTS

SUGGESTED_TYPES = " UNION ALL ".join(rf"""
    SELECT '{name}' AS column_name, count({name}) AS filled_count,
           count(*) FILTER (TRY_CAST({name} AS INT)::VARCHAR = {name}) AS int_count,
           count(*) FILTER (TRY_CAST({name} AS BIGINT)::VARCHAR = {name}) AS bigint_count,
           count(*) FILTER (
               TRY_CAST({name} AS DATE)::VARCHAR = {name} AND {name} SIMILAR TO '\d{{4}}-\d\d-\d\d'
           ) AS date_count,
           CASE filled_count WHEN 0 THEN 'text' WHEN int_count THEN 'int'
                WHEN bigint_count THEN 'bigint' WHEN date_count THEN 'date'
                ELSE 'text' END AS suggested_type
    FROM account_months
    """ for name in ("inn", "mon", "acc_id", "acc_num", "avg_fl_age_group"))

DECIMAL_DIGITS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(digits) AS filled_count,
           count(*) FILTER (digits > 15) AS at_risk_count, max(digits)::INT AS max_digits,
           max(places)::INT AS max_places, at_risk_count > 0 AS needs_override
    FROM (
        SELECT length(trim(regexp_replace({name}::VARCHAR, '[-.]', '', 'g'), '0')) AS digits,
               length(regexp_extract({name}::VARCHAR, '[.]([0-9]*[1-9])', 1)) AS places
        FROM {table}
    )
    """
    for table, name in [
        ("company_features", "credit_limit"),
        ("company_features", "avg_balance"),
        ("company_features", "branch_cnt"),
        ("postings", "amount"),
    ]
)

KEY_VIOLATIONS = """
    SELECT acc_id, mon, count(*) AS row_count, count(DISTINCT account) AS variant_count,
           CASE WHEN acc_id IS NULL OR mon IS NULL THEN 'null_key'
                WHEN variant_count > 1 THEN 'conflict' ELSE 'repeat' END AS problem
    FROM account_months account GROUP BY acc_id, mon
    HAVING acc_id IS NULL OR mon IS NULL OR count(*) > 1
"""

MISSED_ROWS_BY_DAY = """
    WITH exports AS (
        SELECT midnight, max(op_date) AS exported_day
        FROM (SELECT DISTINCT loaded_at::DATE + 1 AS midnight FROM postings)
        JOIN postings ON loaded_at < midnight GROUP BY midnight
    ), marked AS (
        SELECT *,
               EXISTS (FROM exports WHERE exported_day = op_date AND loaded_at < midnight) AS sent
        FROM postings
    )
    SELECT op_date, count(*) AS row_count, count(*) FILTER (sent) AS delivered_rows,
           count(*) FILTER (NOT sent) AS missed_rows,
           coalesce(sum(amount) FILTER (NOT sent), 0)::DECIMAL(38, 2) AS missed_amount
    FROM marked GROUP BY op_date
"""

# Characters that the catalog escapes as %XX in partition specs.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%''*/:=?\[\\\]^{\x7F]"""


def _escape_partition_value(expr: str) -> str:
    escaped_char = (
        f"if(c SIMILAR TO '{_ESCAPED_CHARS_PATTERN}', printf('%%%02X', ord(c)), c)"
    )
    escaped = f"list_aggregate([{escaped_char} FOR c IN string_split({expr}, '')], 'string_agg', '')"
    return f"coalesce({escaped}, '__HIVE_DEFAULT_PARTITION__')"


PARTITION_SIZES = f"""
    SELECT currency, channel,
           'currency=' || {_escape_partition_value("currency")} || '/channel=' || {_escape_partition_value("channel")} AS spec,
           count(*) AS row_count
    FROM (SELECT nullif(currency, '') AS currency, nullif(channel, '') AS channel FROM postings)
    GROUP BY currency, channel
"""

MONTHLY_RECONCILIATION = f"""
    SELECT mon, count(*) FILTER (side = 'source') AS source_rows,
           count(*) FILTER (side = 'target') AS target_rows,
           count(*) FILTER (side = 'both') AS matched_rows,
           CASE WHEN target_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra'
                WHEN matched_rows = greatest(source_rows, target_rows) THEN 'equal'
                ELSE 'differs' END AS verdict
    FROM (
        SELECT mon, 'source' AS side FROM account_months
        UNION ALL SELECT mon, 'target' FROM served_accounts
        UNION ALL SELECT mon, 'both' FROM ({ACCOUNTS_AS_SERVED} INTERSECT ALL {SERVED_ACCOUNTS})
    )
    GROUP BY mon
"""

_UNIQUE_KEY_ROWS_TEMPLATE = """
    FROM (SELECT DISTINCT * FROM ({})) QUALIFY count(*) OVER (PARTITION BY acc_id, mon) = 1
"""
_COMPARED_COLUMNS = (
    *("inn", "acc_date_op", "acc_num", "active_flag"),
    *("active_flag_end_mon", "avg_fl_age", "avg_fl_age_group"),
)

CHANGED_CELLS = f"""
    WITH served AS ({_UNIQUE_KEY_ROWS_TEMPLATE.format(SERVED_ACCOUNTS)}),
         fresh AS ({_UNIQUE_KEY_ROWS_TEMPLATE.format(ACCOUNTS_AS_SERVED)})
""" + " UNION ALL ".join(
    f"""
    SELECT acc_id, mon, '{name}' AS column_name, served.{name}::VARCHAR AS old_value,
           fresh.{name}::VARCHAR AS new_value
    FROM served JOIN fresh USING (acc_id, mon) WHERE served.{name} IS DISTINCT FROM fresh.{name}
    """ for name in _COMPARED_COLUMNS
)
