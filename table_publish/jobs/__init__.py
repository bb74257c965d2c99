"""Built-in jobs for a bank's company data mart. Each job is a function of (spark, data_dir).

`data_dir` contains one Parquet dataset per table. Jobs that publish use their own `Workspace` and
return the data read back from the target. Each module has a companion `<module>_sql.py` that
defines the expected results in DuckDB SQL, which the tests compare with the job output.
"""
