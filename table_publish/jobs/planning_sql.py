"""Expected results for the jobs in `planning`, as DuckDB SQL."""

from table_publish.jobs.shared_sql import get_run_parameter, trim_whitespace


def _substring_after(expr: str, separator: str) -> str:
    return f"if(contains({expr}, '{separator}'), {expr}[strpos({expr}, '{separator}') + 1:], NULL)"


def _percent_decode(expr: str) -> str:
    tokens = f"regexp_extract_all({expr}, '(?s)%[0-9A-Fa-f]{{2}}|.')"
    decoded_char = "if(length(u) = 3, chr(('0x' || u[2:])::INT), u)"
    decoded_chars = f"list_transform({tokens}, lambda u: {decoded_char})"
    return f"if({expr} = '', '', list_aggregate({decoded_chars}, 'string_agg', ''))"


def _default_type(float_type: str) -> str:
    return f"""
        CASE WHEN lower(data_type) IN ('smallint', 'int', 'integer') THEN 'integer'
             WHEN lower(data_type) = 'bigint' THEN 'bigint'
             WHEN lower(data_type) SIMILAR TO '(?s)float|numeric|double( precision)?|decimal.*'
             THEN '{float_type}' ELSE 'text' END
    """


_NULL_PARTITION = "'__HIVE_DEFAULT_PARTITION__'"

_RUNS = f"""
    SELECT *, {get_run_parameter("target_schema")} AS schema_name,
           {get_run_parameter("target_table")} AS table_name,
           lower(schema_name || '.' || table_name) AS target_name
    FROM export_runs
"""

_CONNECTED_RUNS = (
    f"{_RUNS} WHERE ended_at > started_at AND outcome IS DISTINCT FROM 'unreachable'"
)

_OVERRIDE_ENTRIES = f"""
    SELECT run_id, table_id, entry_no::INT AS entry_no,
           lower({trim_whitespace("split_part(piece, ':', 1)")}) AS name,
           lower({trim_whitespace(_substring_after("piece", ":"))}) AS target_type,
           name <> '' AND coalesce(target_type, '') <> '' AS is_valid
    FROM (
        SELECT run_id, table_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS entry_no
        FROM (SELECT *, string_split({get_run_parameter("type_overrides")}, ';') AS pieces FROM export_runs)
    )
    WHERE {trim_whitespace("piece")} <> ''
"""

OVERRIDE_AUDIT_RESULTS = f"""
    WITH entries AS ({_OVERRIDE_ENTRIES})
    SELECT run_id, entry_no, name AS column_name, target_type,
           CASE WHEN NOT is_valid THEN 'malformed'
                WHEN EXISTS (
                    FROM entries later WHERE later.run_id = e.run_id AND later.is_valid
                    AND later.entry_no > e.entry_no AND later.name = e.name
                ) THEN 'superseded'
                WHEN NOT EXISTS (
                    FROM source_columns c
                    WHERE c.table_id = e.table_id AND lower(c.column_name) = e.name
                ) THEN 'unknown_column'
                ELSE 'applied' END AS verdict
    FROM entries e
"""

TYPE_LISTS = f"""
    WITH overrides AS (
        SELECT run_id, name, arg_max(target_type, entry_no) AS target_type
        FROM ({_OVERRIDE_ENTRIES}) WHERE is_valid GROUP BY ALL
    ), typed AS (
        SELECT *, coalesce(target_type, {_default_type("float")}) AS type_name
        FROM export_runs
        JOIN (SELECT *, lower(column_name) AS name FROM source_columns) USING (table_id)
        LEFT JOIN overrides USING (run_id, name)
    )
    SELECT run_id, table_id,
           coalesce(
               string_agg(name || ' ' || type_name, ', ' ORDER BY column_no)
                   FILTER (type_name <> 'text'),
               ''
           ) AS type_list,
           count(*) FILTER (type_name = 'text') AS text_columns
    FROM typed GROUP BY run_id, table_id
"""

SCHEMA_DRIFT = f"""
    WITH pairs AS (
        SELECT DISTINCT table_id, target_id
        FROM ({_RUNS}) JOIN target_tables USING (schema_name, table_name)
        WHERE {get_run_parameter("type_overrides")} IS NULL
          AND table_id IN (SELECT table_id FROM source_columns)
    ), sources AS (
        SELECT table_id, target_id, column_no, column_name AS source_column,
               {_default_type("double precision")} AS expected
        FROM pairs JOIN source_columns USING (table_id)
    ), targets AS (
        SELECT table_id, target_id, generate_subscripts(column_list, 1)::INT AS column_no,
               unnest(column_list) AS listed, true AS present
        FROM pairs JOIN target_tables USING (target_id)
    )
    SELECT table_id, target_id, column_no,
           CASE WHEN present IS NULL THEN 'source_only' WHEN expected IS NULL THEN 'target_only'
                WHEN lower(source_column) IS DISTINCT FROM lower(listed.column_name)
                THEN 'name_differs'
                WHEN expected IS DISTINCT FROM listed.data_type THEN 'type_differs' END AS finding,
           source_column, listed.column_name AS target_column
    FROM sources FULL JOIN targets USING (table_id, target_id, column_no)
    WHERE finding IS NOT NULL
"""

DECODED_SPECS = f"""
    SELECT partition_id, table_id, level_no::INT AS level_no, split_part(piece, '=', 1) AS key_name,
           {_percent_decode(f"nullif({_substring_after('piece', '=')}, {_NULL_PARTITION})")} AS key_value
    FROM (
        SELECT *, unnest(string_split(spec, '/')) AS piece,
               generate_subscripts(string_split(spec, '/'), 1) AS level_no
        FROM source_partitions
    )
"""

LATEST_PARTITIONS = f"""
    WITH latest AS (
        SELECT table_id, count(*) AS partition_count,
               max(spec) FILTER (
                   spec SIMILAR TO '[^/]*=[^/]*(/[^/]*=[^/]*)*'
                   AND NOT contains(spec, {_NULL_PARTITION})
               ) AS spec
        FROM source_partitions GROUP BY table_id
    ), filters AS (
        SELECT table_id, spec,
               string_agg(
                   key_name || '=''' || replace(key_value, '''', '''''') || '''', ' AND '
                   ORDER BY level_no
               ) AS row_filter
        FROM ({DECODED_SPECS}) JOIN source_partitions USING (partition_id, table_id) GROUP BY ALL
    )
    SELECT table_id, schema_name || '.' || table_name AS source_name,
           coalesce(partition_count, 0) AS partition_count, spec AS latest_spec, row_filter
    FROM source_tables LEFT JOIN latest USING (table_id) LEFT JOIN filters USING (table_id, spec)
"""

PARTITION_ORDERS = f"""
    SELECT table_id, max(spec) AS text_latest,
           first(spec ORDER BY ranks DESC, spec DESC) AS value_latest,
           text_latest <> value_latest AS misordered
    FROM (
        SELECT *, list_transform(
            [coalesce({_substring_after("piece", "=")}, piece) FOR piece IN string_split(spec, '/')],
            lambda v: if(v SIMILAR TO '[0-9]{{1,18}}', (0, v::BIGINT, ''), (1, 0, v))
        ) AS ranks
        FROM source_partitions WHERE NOT contains(spec, {_NULL_PARTITION})
    )
    GROUP BY table_id
"""

RUN_PLANS = f"""
    SELECT run_id,
           CASE WHEN {get_run_parameter("sample_data")} IS NOT NULL THEN 'sample'
                WHEN lower({trim_whitespace("max_partition")}) = 'true' THEN 'latest_partition'
                ELSE 'whole_table' END AS source_mode,
           CASE WHEN target_name IS NULL OR url IS NULL THEN 'invalid'
                WHEN main.target_id IS NOT NULL THEN 'refresh' ELSE 'first_load' END AS load_kind,
           if(load_kind = 'refresh', r.schema_name || '.tmp_' || r.table_name, NULL)
               AS staging_table,
           if(load_kind = 'refresh', r.schema_name || '.backup_' || r.table_name, NULL)
               AS backup_table,
           if(load_kind = 'refresh', saved.target_id IS NOT NULL, NULL) AS backup_exists,
           if(load_kind = 'refresh', (lower({trim_whitespace("debug_mode")}) = 'true') IS TRUE, NULL)
               AS keep_staging,
           url || if(contains(url, '?'), '&', '?') || 'prepareThreshold=0' AS write_url
    FROM (SELECT *, {get_run_parameter("db_url")} AS url FROM ({_RUNS})) r
    LEFT JOIN target_tables main USING (schema_name, table_name)
    LEFT JOIN target_tables saved
           ON saved.schema_name = r.schema_name AND saved.table_name = 'backup_' || r.table_name
"""

LEFTOVER_TABLES = """
    SELECT schema_name, table_name[length(prefix) + 1:] AS base_name,
           bool_or(prefix = '') AS has_main, bool_or(prefix = 'backup_') AS has_backup,
           bool_or(prefix = 'tmp_') AS has_staging,
           CASE WHEN has_staging AND has_backup AND NOT has_main THEN 'restore_backup'
                WHEN has_staging THEN 'drop_staging' ELSE 'none' END AS next_step
    FROM (SELECT *, regexp_extract(table_name, '^(tmp_|backup_)') AS prefix FROM target_tables)
    GROUP BY schema_name, base_name
"""

OVERLAPPING_RUNS = f"""
    WITH runs AS ({_CONNECTED_RUNS})
    SELECT later.run_id, target_name, count(*) AS clash_count, max(earlier.ended_at) AS busy_until
    FROM runs later JOIN runs earlier USING (target_name)
    WHERE (earlier.started_at, earlier.run_id) < (later.started_at, later.run_id)
      AND earlier.ended_at > later.started_at
    GROUP BY ALL
"""

DAILY_CONNECTION_PEAKS = f"""
    WITH runs AS ({_CONNECTED_RUNS}), starts AS (
        SELECT starting.run_id, starting.started_at, 5 * count(*) AS connections
        FROM runs starting JOIN runs active
          ON active.started_at <= starting.started_at AND starting.started_at < active.ended_at
        GROUP BY ALL
    )
    SELECT started_at::DATE AS run_day, count(*) AS run_count, max(connections) AS peak_connections,
           first(started_at ORDER BY connections DESC, started_at) AS peak_at,
           peak_connections > 100 AS over_limit
    FROM starts GROUP BY run_day
"""

DEPENDENCY_LEVELS = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT table_id, upstream_id FROM table_lineage
        WHERE table_id <> upstream_id AND table_id IN (SELECT table_id FROM source_tables)
          AND upstream_id IN (SELECT table_id FROM source_tables)
    ), inputs (table_id, input_id) AS (
        SELECT * FROM links
        UNION
        SELECT inputs.table_id, upstream_id FROM inputs JOIN links ON links.table_id = input_id
    ), stuck AS (
        SELECT table_id FROM inputs
        WHERE input_id IN (SELECT table_id FROM inputs WHERE table_id = input_id)
    ), depths (table_id, depth) AS (
        SELECT table_id, 0 FROM source_tables ANTI JOIN stuck USING (table_id)
        UNION
        SELECT links.table_id, depth + 1 FROM depths JOIN links ON upstream_id = depths.table_id
        WHERE links.table_id NOT IN (SELECT table_id FROM stuck)
    )
    SELECT table_id, max(depth) AS wave, wave IS NULL AS blocked
    FROM source_tables LEFT JOIN depths USING (table_id) GROUP BY table_id
"""

TARGET_FRESHNESS = f"""
    WITH RECURSIVE exports AS (
        SELECT target_name, table_id, started_at AS exported_at FROM ({_RUNS})
        WHERE outcome = 'ok' AND table_id IS NOT NULL AND target_name IS NOT NULL
          AND {get_run_parameter("sample_data")} IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY target_name ORDER BY started_at DESC, run_id DESC
        ) = 1
    ), inputs (target_name, input_id) AS (
        SELECT target_name, table_id FROM exports
        UNION
        SELECT target_name, upstream_id FROM inputs JOIN table_lineage ON table_id = input_id
        WHERE upstream_id IS NOT NULL
    )
    SELECT target_name, exports.table_id, exported_at, count(DISTINCT input_id) AS input_count,
           max(created_at) AS newest_data_at, (newest_data_at > exported_at) IS TRUE AS stale
    FROM exports JOIN inputs USING (target_name)
    LEFT JOIN source_partitions ON source_partitions.table_id = input_id
    GROUP BY target_name, exports.table_id, exported_at
"""
