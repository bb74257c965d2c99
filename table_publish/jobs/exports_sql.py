"""Expected results for the jobs in `exports`, as DuckDB SQL."""

from table_publish.jobs.shared_sql import (
    MAPPED_FEATURES,
    MAPPED_POSTINGS,
    LATEST_POSTING_REVISIONS,
)

ALL_POSTINGS = MAPPED_POSTINGS

POSTINGS_OF_LATEST_DAY = f"""
    {MAPPED_POSTINGS} WHERE postings.op_date = (SELECT max(op_date) FROM postings)
"""

POSTINGS_OF_NAMED_PARTITION = (
    f"{MAPPED_POSTINGS} WHERE currency = 'KRV' AND channel = 'web/api'"
)

FEATURES_LATEST_BY_VALUE = f"""
    {MAPPED_FEATURES} WHERE yr IS NOT NULL AND mon IS NOT NULL
    QUALIFY rank() OVER (ORDER BY yr DESC, mon DESC) = 1
"""

FEATURES_LATEST_BY_NAME = f"""
    {MAPPED_FEATURES} WHERE yr IS NOT NULL AND mon IS NOT NULL
    QUALIFY rank() OVER (ORDER BY 'yr=' || yr || '/mon=' || mon DESC) = 1
"""

LATEST_PROFILES = """
    SELECT company_id, inn, legal_name, registered_on::VARCHAR AS registered_on,
           is_resident::VARCHAR AS is_resident, size_class::VARCHAR AS size_class, snapshot_at
    FROM company_profiles
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM company_profiles WHERE snapshot_at <> '')
"""

POSTINGS_WITHOUT_NUL = """
    SELECT op_id, revision::INT AS revision, replace(inn, chr(0), '') AS inn,
           replace(currency, chr(0), '') AS currency, replace(channel, chr(0), '') AS channel,
           replace(purpose, chr(0), '') AS purpose,
           (strlen(whole) - strlen(replace(whole, chr(0), '')))::INT AS removed_chars
    FROM (SELECT *, concat(inn, currency, channel, purpose) AS whole FROM postings)
"""

MONTHLY_TURNOVER = f"""
    WITH turnover AS (
        SELECT inn, strftime(op_date, '%Y-%m') AS op_month, currency, count(*) AS op_count,
               sum(amount) AS net_amount
        FROM ({LATEST_POSTING_REVISIONS}) WHERE is_void IS NOT TRUE GROUP BY ALL
    ), sizes AS (
        SELECT inn, max(size_class)::VARCHAR AS size_class FROM company_profiles
        WHERE snapshot_at = (SELECT max(snapshot_at) FROM company_profiles) GROUP BY inn
    )
    SELECT inn, op_month, currency, size_class, op_count, net_amount
    FROM turnover LEFT JOIN sizes USING (inn)
"""

MART_BATCH_REPORT = """
    WITH exports (table_name, outcome, target_rows, backup_rows) AS (
        SELECT 'account_months', 'refreshed', count(*), (SELECT count(*) FROM served_accounts)
        FROM account_months
        UNION ALL SELECT 'company_features', 'created', count(*), NULL FROM company_features
        UNION ALL SELECT 'retired_table', 'failed', NULL, NULL
        UNION ALL SELECT 'company_profiles', 'created', count(*), NULL FROM company_profiles
        UNION ALL SELECT 'postings', 'created', count(*), NULL FROM postings
    ), widths AS (
        SELECT table_name, count(*)::INT AS column_count,
               (count(*) FILTER (
                   data_type NOT SIMILAR TO 'SMALLINT|INTEGER|BIGINT|FLOAT|DOUBLE|DECIMAL.*'
               ))::INT AS text_columns
        FROM information_schema.columns GROUP BY table_name
    )
    SELECT table_name AS source_name, outcome, target_rows, column_count, text_columns, backup_rows
    FROM exports LEFT JOIN widths USING (table_name)
"""
