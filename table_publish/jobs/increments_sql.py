"""Expected results for the jobs in `increments`, as DuckDB SQL."""

from table_publish.jobs.shared_sql import (
    ACCOUNTS_AS_SERVED,
    LATEST_ACCOUNTS,
    LATEST_MONTH,
    SERVED_ACCOUNTS,
    nullify_empty_month,
)

ACCOUNTS_WITH_LATEST_MONTH = f"""
    {SERVED_ACCOUNTS} WHERE (mon = {LATEST_MONTH}) IS NOT TRUE UNION ALL {LATEST_ACCOUNTS}
"""

ACCOUNTS_WITH_MISSING_MONTHS = f"""
    {SERVED_ACCOUNTS} UNION ALL
    {ACCOUNTS_AS_SERVED} ANTI JOIN served_accounts USING (mon) WHERE mon <> ''
"""

ACCOUNTS_WITH_SOURCE_MONTHS = nullify_empty_month(ACCOUNTS_AS_SERVED)

_MONTHLY_BATCH = """
    CASE WHEN loaded_at < TIMESTAMP '2024-11-01' THEN 1
         WHEN loaded_at < TIMESTAMP '2024-12-01' THEN 2 ELSE 3 END
"""

DAYS_BY_LOAD = f"""
    SELECT {_MONTHLY_BATCH} AS load_no, op_date::VARCHAR AS op_date, count(*) AS row_count,
           max(loaded_at)::VARCHAR AS last_loaded_at
    FROM postings GROUP BY ALL
"""

MERGED_ACCOUNTS = f"""
    WITH accepted AS (
        SELECT * FROM (SELECT DISTINCT * FROM ({ACCOUNTS_AS_SERVED}))
        WHERE acc_id IS NOT NULL AND mon IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY acc_id, mon) = 1
    )
    SELECT *, 'kept' AS origin FROM served_accounts ANTI JOIN accepted USING (acc_id, mon)
    UNION ALL SELECT *, 'updated' FROM accepted SEMI JOIN served_accounts USING (acc_id, mon)
    UNION ALL SELECT *, 'inserted' FROM accepted ANTI JOIN served_accounts USING (acc_id, mon)
"""

CHANGES_BY_BATCH = f"""
    WITH batched AS (SELECT *, {_MONTHLY_BATCH} AS batch_no FROM postings),
    states AS (
        SELECT seen.batch_no, op_id, revision::INT AS revision, is_void IS NOT TRUE AS live
        FROM (SELECT DISTINCT batch_no, op_id FROM batched) seen JOIN batched USING (op_id)
        WHERE batched.batch_no <= seen.batch_no
        QUALIFY row_number() OVER (
            PARTITION BY seen.batch_no, op_id ORDER BY revision DESC, loaded_at DESC
        ) = 1
    ), steps AS (
        SELECT *, lag(live, 1, false) OVER earlier AS was_live,
               lag(revision) OVER earlier AS old_revision
        FROM states WINDOW earlier AS (PARTITION BY op_id ORDER BY batch_no)
    )
    SELECT batch_no, op_id, revision,
           CASE WHEN live AND NOT was_live THEN 'inserted'
                WHEN was_live AND NOT live THEN 'deleted'
                WHEN live AND revision > old_revision THEN 'updated'
                ELSE 'none' END AS change_kind
    FROM steps
"""
