"""DuckDB queries that compute the expected results of the jobs in `type_maps`."""

from table_publish.jobs.shared_sql import MAPPED_FEATURES


def _try_cast_integer(column: str, type_name: str) -> str:
    digits = rf"regexp_extract({column}::VARCHAR, '^[\x00-\x20\x7F]*([+-]?\d+)[\x00-\x20\x7F]*$', 1)"
    return f"TRY_CAST({digits} AS {type_name})"


def _cast_fails(column: str, type_name: str) -> str:
    return f"({column} IS NOT NULL AND {_try_cast_integer(column, type_name)} IS NULL)"


def _format_collection(list_expr: str, element_expr: str, brackets: str) -> str:
    elements = (
        f"list_transform({list_expr}, lambda x: coalesce({element_expr}, 'null'))"
    )
    joined = (
        f"if(len({list_expr}) = 0, '', list_aggregate({elements}, 'string_agg', ', '))"
    )
    return f"'{brackets[0]}' || {joined} || '{brackets[1]}'"


def _format_struct(struct_expr: str, *fields: str) -> str:
    field_exprs = ", ".join(
        f"coalesce({struct_expr}.{field}::VARCHAR, 'null')" for field in fields
    )
    return f"if({struct_expr} IS NULL, NULL, '{{' || concat_ws(', ', {field_exprs}) || '}}')"


FEATURES_IN_DEFAULT_TYPES = MAPPED_FEATURES

# Matches, in hex, the longest valid prefix of a UTF-8 sequence, or else a single byte.
_UTF8_UNIT = (
    "(C[2-9A-F]|D.)[89AB].|(E0[AB]|ED[89]|E[1-9A-CEF][89AB]).([89AB].)?"
    "|(F0[9AB]|F48|F[123][89AB]).([89AB].){0,2}|.."
)

PROFILES_AS_TEXT = f"""
    SELECT company_id, inn, legal_name, {_format_collection("former_inns", "x", "[]")} AS former_inns,
           {_format_collection("map_entries(attrs)", "x.key || ' -> ' || coalesce(x.value, 'null')", "{}")}
               AS attrs,
           {_format_struct("address", "city", "street", "house")} AS address,
           {_format_collection("licences", _format_struct("x", "code", "since"), "[]")} AS licences,
           if(octet_length(seal) = 0, '', list_aggregate(
               list_transform(
                   regexp_extract_all(hex(seal), '{_UTF8_UNIT}'),
                   lambda unit: coalesce(TRY(decode(unhex(unit))), chr(65533))
               ), 'string_agg', ''
           )) AS seal,
           registered_on::VARCHAR AS registered_on, is_resident::VARCHAR AS is_resident,
           size_class::VARCHAR AS size_class, updated_at::VARCHAR AS updated_at, snapshot_at
    FROM company_profiles
"""

POSTINGS_IN_NATIVE_TYPES = """
    SELECT * REPLACE (op_kind::INT AS op_kind, encode(purpose) AS purpose) FROM postings
"""

SIGNAL_COLUMNS = """
    WITH typed AS (
        SELECT ordinal_position::INT AS column_no, column_name, data_type,
               CASE WHEN data_type IN ('SMALLINT', 'INTEGER') THEN 'integer'
                    WHEN data_type = 'BIGINT' THEN 'bigint'
                    WHEN data_type SIMILAR TO 'FLOAT|DOUBLE|DECIMAL.*' THEN 'float'
                    ELSE 'text' END AS target_type
        FROM information_schema.columns WHERE table_name = 'company_signals'
    ), cells AS (
        UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM company_signals)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
    SELECT column_no, column_name, target_type, count(cell) AS filled_count,
           max(CASE WHEN data_type = 'FLOAT' THEN TRY_CAST(cell AS FLOAT)::DOUBLE
                    WHEN target_type <> 'text' THEN TRY_CAST(cell AS DOUBLE) END)
               AS greatest_number,
           max(cell) FILTER (target_type = 'text') AS greatest_text
    FROM typed LEFT JOIN cells USING (column_name) GROUP BY ALL
"""

ACCOUNTS_WITH_OVERRIDES = """
    SELECT * REPLACE (
        acc_date_op::VARCHAR AS acc_date_op, active_flag::VARCHAR AS active_flag,
        avg_fl_age::DECIMAL(38, 18) AS avg_fl_age
    )
    FROM account_months
"""

ACCOUNTS_WITH_BAD_VALUES_NULL = rf"""
    SELECT * REPLACE (
        {_try_cast_integer("inn", "INT")} AS inn,
        TRY_CAST(
            regexp_extract(mon, '^[\x00-\x20\x7F]*(\d{{4}}-\d\d-\d\d)[\x00-\x20\x7F]*$', 1) AS DATE
        )::TIMESTAMP AS mon,
        (epoch_us(acc_date_op) * 0.000001)::DECIMAL(38, 18) AS acc_date_op,
        active_flag <> 0 AS active_flag, avg_fl_age::VARCHAR AS avg_fl_age,
        {_try_cast_integer("avg_fl_age_group", "BIGINT")} AS avg_fl_age_group
    )
    FROM account_months
"""

STRICT_OVERRIDE_RESULTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{type_name}' AS target_type,
           count(*) FILTER ({_cast_fails(name, type_name)}) AS bad_rows, bad_rows = 0 AS published,
           if(published, count(*), NULL) AS target_rows
    FROM account_months
    """
    for name, type_name in [
        ("inn", "int"),
        ("acc_id", "int"),
        ("acc_id", "bigint"),
        ("active_flag", "smallint"),
        ("avg_fl_age", "smallint"),
    ]
)

_QUARANTINE_OVERRIDES = {
    "inn": "bigint",
    "acc_id": "bigint",
    "avg_fl_age": "smallint",
    "avg_fl_age_group": "int",
}
_FAILED_COLUMN_EXPRS = ", ".join(
    f"if({_cast_fails(name, type_name)}, '{name}', NULL)"
    for name, type_name in _QUARANTINE_OVERRIDES.items()
)
_OUTPUT_COLUMN_EXPRS = ", ".join(
    f"if(faults = '', {_try_cast_integer(name, type_name)}::VARCHAR, {name}::VARCHAR) AS {name}"
    for name, type_name in _QUARANTINE_OVERRIDES.items()
)

ACCOUNTS_LOADED_AND_REJECTED = f"""
    SELECT if(faults = '', 'main', 'rejected') AS table_role, mon, {_OUTPUT_COLUMN_EXPRS},
           nullif(faults, '') AS bad_columns
    FROM (SELECT *, concat_ws(',', {_FAILED_COLUMN_EXPRS}) AS faults FROM account_months)
"""

ACCOUNT_COLUMN_MAPPINGS = """
    WITH mapped (column_name, source_type, target_type, rule) AS (
        VALUES ('inn', 'string', 'varchar(12)', 'override'),
               ('mon', 'string', 'string', 'default'),
               ('acc_date_op', 'timestamp_ntz', 'string', 'default'),
               ('acc_id', 'string', 'string', 'default'),
               ('acc_num', 'string', 'char(20)', 'override'),
               ('active_flag', 'int', 'boolean', 'override'),
               ('active_flag_end_mon', 'int', 'int', 'default'),
               ('avg_fl_age', 'int', 'tinyint', 'override'),
               ('avg_fl_age_group', 'string', 'string', 'default')
    ), bad (column_name, bad_rows) AS (
        SELECT 'inn', count(*) FROM account_months WHERE length(inn) > 12
        UNION ALL SELECT 'acc_num', count(*) FROM account_months WHERE length(acc_num) > 20
        UNION ALL SELECT 'avg_fl_age', count(*) FROM account_months
        WHERE avg_fl_age NOT BETWEEN -128 AND 127
    )
    SELECT mapped.*, coalesce(bad_rows, 0) AS bad_rows FROM mapped LEFT JOIN bad USING (column_name)
"""

SIZED_TEXT_LOADS = """
    WITH sized AS (
        SELECT load_no, column_name, size_limit, count(postings.op_id) AS row_count,
               count(*) FILTER (size > size_limit) AS too_long_rows,
               coalesce(sum(size), 0)::BIGINT AS chars
        FROM (
            VALUES (1, 'currency', 3), (1, 'purpose', 40000), (1, 'op_date', 10), (2, 'inn', 12),
                   (3, 'channel', 64), (3, 'purpose', 64)
        ) overrides (load_no, column_name, size_limit)
        LEFT JOIN postings ON true, LATERAL (
            SELECT length(CASE column_name
                WHEN 'currency' THEN currency WHEN 'purpose' THEN purpose WHEN 'inn' THEN inn
                WHEN 'channel' THEN channel ELSE op_date::VARCHAR END) AS size
        )
        GROUP BY ALL
    )
    SELECT load_no, column_name, size_limit, too_long_rows,
           max(too_long_rows) OVER (PARTITION BY load_no) = 0 AS published,
           if(published, row_count, NULL) AS target_rows, if(published, chars, NULL) AS target_chars
    FROM sized
"""
