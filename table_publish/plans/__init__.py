"""Warehouse-wide export planning and audits, based on catalog metadata and the run log.

The functions take the following tables as DataFrames. Extra columns are allowed.

tables      table_id (unique), schema_name, table_name
columns     table_id, column_no (1-based, unique within a table), column_name, data_type
partitions  partition_id (unique), table_id, spec, created_at
lineage     table_id, upstream_id: a table and one of its direct upstream dependencies
targets     target_id (unique), schema_name, table_name, and column_list, an array of
            (column_name, data_type): the tables currently in the target database
runs        run_id (unique), table_id, planned_rows, started_at, ended_at, outcome, and the
            raw user-entered parameters: target_schema, target_table, db_url, type_overrides,
            max_partition, debug_mode, sample_data
"""
