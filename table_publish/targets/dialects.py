"""SQL dialects for the supported databases. Anything not covered here uses standard SQL."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from table_publish.errors import ConfigurationError

# Disables server-side prepared statements, which a transaction-mode connection pooler cannot retain.
POOLER_OPTION = "prepareThreshold=0"


@dataclass(frozen=True)
class Dialect:
    """A database's JDBC driver and SQL templates. The templates take quoted identifiers.

    `as_text` makes any column that Spark reads as a string, such as a UUID, sortable as text.
    `comparable_text` casts only as needed for equality checks, so indexes remain usable. Its result
    holds up to `max_key_chars` UTF-16 code units. `table_bytes` takes names as string literals, and
    `sample` ends in a WHERE predicate.
    """

    url_prefix: str
    driver: str
    rename: str
    set_owner: str | None
    as_text: str
    table_bytes: str
    sample: str
    max_name_bytes: int
    max_key_chars: int | None = None
    takes_sized_nulls: bool = True
    comparable_text: str = "{value}"
    url_option: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def write_url(self, url: str) -> str:
        """Append the dialect's option to a JDBC URL, unless the URL already sets it."""
        if self.url_option is None or self.url_option.partition("=")[0] + "=" in url:
            return url
        return url + ("&" if "?" in url else "?") + self.url_option


POSTGRESQL = Dialect(
    url_prefix="jdbc:postgresql:",
    driver="org.postgresql.Driver",
    rename="ALTER TABLE {table} RENAME TO {name}",
    set_owner="ALTER TABLE {table} OWNER TO {owner}",
    as_text="CAST({value} AS TEXT)",
    table_bytes=(
        "SELECT CAST(pg_relation_size({full_name}) + COALESCE(SUM(pg_relation_size(relid)), 0)"
        " AS BIGINT) FROM pg_partition_tree({full_name}) WHERE level > 0"
    ),
    sample="SELECT {columns} FROM {table} TABLESAMPLE SYSTEM (100 * {share}) WHERE TRUE",
    max_name_bytes=63,
    url_option=POOLER_OPTION,
    properties={"reWriteBatchedInserts": "true"},
)

# Derby ships with Spark. Its tables belong to their schema's owner, it stores text as CLOB, which
# cannot be compared, and its comparisons ignore trailing spaces. Its VARCHAR columns reject the
# nulls that Spark sends, which are typed as CLOB.
DERBY = Dialect(
    url_prefix="jdbc:derby:",
    driver="org.apache.derby.iapi.jdbc.AutoloadedDriver",
    rename="RENAME TABLE {table} TO {name}",
    set_owner=None,
    as_text="CAST({value} AS VARCHAR(32672))",
    table_bytes=(
        "SELECT SUM(numallocatedpages * pagesize)"
        " FROM TABLE (SYSCS_DIAG.SPACE_TABLE({schema}, {table})) t WHERE isindex = 0"
    ),
    sample="SELECT {columns} FROM {table} WHERE RANDOM() < {share}",
    max_name_bytes=128,
    max_key_chars=32672,
    takes_sized_nulls=False,
    properties={"pushDownPredicate": "false"},
    comparable_text="CAST({value} AS VARCHAR(32672))",
)


def get_dialect(url: str) -> Dialect:
    """Return the dialect for a JDBC URL."""
    for dialect in (POSTGRESQL, DERBY):
        if url.startswith(dialect.url_prefix):
            return dialect
    raise ConfigurationError(
        "the database address must start with jdbc:postgresql: or jdbc:derby:"
    )


def identifier(*parts: str) -> str:
    """Quote and join the parts of an identifier so that the database uses it verbatim."""
    return ".".join('"' + part.replace('"', '""') + '"' for part in parts)


def text_literal(text: str) -> str:
    """Quote `text` as a standard SQL string literal."""
    return "'" + text.replace("'", "''") + "'"
