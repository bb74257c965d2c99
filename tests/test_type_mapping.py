"""Tests for column type mapping rules and the resulting casts."""

from __future__ import annotations

import random
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    LongType,
    StringType,
    StructType,
)

from table_publish import ALL_TEXT, KEEP_TYPES, TypeMapping, map_types
from table_publish.errors import (
    ConversionError,
    OverrideError,
    SchemaMismatchError,
    ConfigurationError,
)
from table_publish.functions.casts import can_convert, convert
from table_publish.functions.column_types import (
    TYPE_ALIASES,
    build_column_types_ddl,
    resolve_override_type,
)
from table_publish.operators.type_mapping import conversion_errors, parse_overrides
from tests.support import settings

ACCOUNTS_SCHEMA = (
    "inn string, mon string, acc_date_op timestamp, acc_id string, acc_num string,"
    " active_flag int, active_flag_end_mon int, avg_fl_age int, avg_fl_age_group string"
)


@pytest.mark.parametrize(
    ("columns", "overrides", "expected"),
    [
        (
            ACCOUNTS_SCHEMA,
            "inn: int; mon: timestamp; acc_date_op:decimal(38,18); avg_fl_age_group :   bigint;"
            " active_flag: bool; avg_fl_age: text",
            "inn int, mon timestamp, acc_date_op decimal(38,18), active_flag boolean,"
            " active_flag_end_mon int, avg_fl_age_group bigint",
        ),
        (
            ACCOUNTS_SCHEMA,
            "acc_date_op: text; active_flag: text; avg_fl_age: decimal(38,18)",
            "active_flag_end_mon int, avg_fl_age decimal(38,18)",
        ),
        (
            "a smallint, b int, c bigint, d tinyint, e float, f numeric, g double,"
            " h decimal(38,18)",
            None,
            "a int, b int, c bigint, e double, f double, g double, h double",
        ),
        (
            "a array<string>, b map<int,int>, c timestamp, d boolean, e date, f binary",
            None,
            "",
        ),
        ("a interval day, b struct<x:int>, c bigint", "missing: nonsense", "c bigint"),
        (
            "key string, username int, created_on string",
            "key: integer; username: text; created_on: timestamp with time zone",
            "key int, created_on timestamp",
        ),
    ],
)
def test_builds_column_types_ddl_from_mapped_schema(
    spark, columns, overrides, expected
):
    mapped_df = map_types(spark.createDataFrame([], columns), overrides)
    assert build_column_types_ddl(mapped_df.schema).replace("`", "") == expected


def test_parse_overrides_normalizes_case_and_whitespace():
    text = " A.b : INT ;; a.B:Double   Precision;c: x:y ; "
    assert parse_overrides(text) == {"a.b": "double precision", "c": "x:y"}
    assert parse_overrides(None) == parse_overrides(" ") == {}


@pytest.mark.parametrize("text", ["a", "a:", ": int", "a: int; b"])
def test_rejects_malformed_overrides(text):
    with pytest.raises(OverrideError):
        parse_overrides(text)


@pytest.mark.parametrize(
    "name", ["numeric(18, 2)", "decimal ( 18 ,2 )", "decimal(18,2)"]
)
def test_resolves_decimal_syntax_variants(name):
    assert resolve_override_type(name, "amount", StringType()) == DecimalType(18, 2)


@pytest.mark.parametrize(
    "name",
    ["money", "decimal(39,0)", "decimal(2,3)", "decimal(0)", "varchar(0)", "int)"],
)
def test_invalid_type_raises_with_column_name(name):
    with pytest.raises(OverrideError, match="'amount'"):
        resolve_override_type(name, "amount", StringType())


def test_rejects_unknown_error_mode():
    with pytest.raises(ConfigurationError):
        TypeMapping(on_error="skip")


def test_type_precedence_is_override_then_target_then_default(spark):
    schema = StructType.fromDDL("a int, b int, c int")
    plan = TypeMapping("a: text").plan(schema, {"a": LongType(), "b": LongType()})
    assert [(column.target_type.simpleString(), column.rule) for column in plan] == [
        ("string", "override"),
        ("bigint", "target"),
        ("int", "default"),
    ]


CONVERSIONS = [
    ("' 04 '", "int", "4"),
    ("'3.0'", "int", None),
    ("''", "bigint", None),
    ("40000", "smallint", None),
    ("2.5D", "int", "2"),
    ("2.5BD", "int", "3"),
    ("double('NaN')", "int", None),
    ("1e300", "real", None),
    ("double('-Infinity')", "real", "-Infinity"),
    ("'1e999'", "float8", None),
    ("'-inf'", "float8", "-Infinity"),
    ("128", "tinyint", None),
    ("'ёж'", "varchar(2)", "ёж"),
    ("'ab '", "character varying (2)", None),
    ("-10", "char(2)", None),
    ("-1", "bool", "true"),
    ("'no'", "bool", "false"),
    ("'2024'", "date", None),
    ("'0000-01-01'", "date", None),
    ("'2024-02-29'", "date", "2024-02-29"),
    ("'2024-11-01 03:00:00+03'", "timestamptz", "2024-11-01 00:00:00"),
    ("'2024-11-01T03:00:00.25Z'", "timestamptz", "2024-11-01 03:00:00.25"),
    ("'2024-11-01 03:00'", "timestamp", "2024-11-01 03:00:00"),
    ("'10:00:00'", "timestamp", None),
    ("DATE '1970-01-02'", "bigint", "86400"),
    ("TIMESTAMP '1969-12-31 23:59:59.75Z'", "decimal(10,3)", "-0.250"),
    ("123.456BD", "decimal(4,2)", None),
    ("12", "bytea", "12"),
    ("cast(0 AS decimal(38,18))", "text", "0.000000000000000000"),
    ("array(X'41FF')", "text", "[A�]"),
]


def test_conversions(spark):
    df = spark.sql(
        "SELECT "
        + ", ".join(f"{case[0]} AS c{i}" for i, case in enumerate(CONVERSIONS))
    )
    overrides = ";".join(f"c{i}: {case[1]}" for i, case in enumerate(CONVERSIONS))
    converted_df = map_types(df, TypeMapping(overrides, on_error="null"))
    actual = map_types(converted_df, ALL_TEXT).first()
    assert [(*case[:2], text) for case, text in zip(CONVERSIONS, actual)] == CONVERSIONS


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_value_raises_with_column_name(spark, ansi):
    df = spark.range(3).selectExpr("if(id = 2, 'x', id || '') AS `it's a.b`")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(ConversionError, match="`it's a.b` does not convert to int"):
            with conversion_errors():
                map_types(df, "IT'S A.B: int").collect()


def test_binary_to_string_matches_python_utf8_decoding(spark):
    rng = random.Random(1)
    alphabet = bytes.fromhex("41 80 8f 90 9f a0 bf c0 c2 e0 e1 ed f0 f4 f5 ff")
    values = [bytes(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(2_000)]
    df = spark.createDataFrame([(value,) for value in values], "seal binary")
    actual = [text for (text,) in map_types(df).collect()]
    assert actual == [value.decode(errors="replace") for value in values]


def test_decimal_converts_to_nearest_double(spark):
    rng = random.Random(2)
    values = [
        Decimal(f"{rng.randrange(10 ** rng.randint(1, 38))}E-18") for _ in range(2_000)
    ]
    df = spark.createDataFrame([(value,) for value in values], "x decimal(38,18)")
    assert [x for (x,) in map_types(df).collect()] == [float(value) for value in values]


def test_maps_wide_table_in_single_projection(spark):
    wide_df = spark.range(1).selectExpr(*(f"tinyint(id) AS c{i}" for i in range(300)))
    plan = map_types(wide_df)._jdf.queryExecution().analyzed().toString()
    assert plan.count("Project") == 2
    assert map_types(wide_df, KEEP_TYPES) is wide_df


@pytest.mark.parametrize("name", ["numeric", "decimal", "dec"])
def test_decimal_override_without_precision_is_lossless_or_rejected(spark, name):
    df = spark.sql(
        f"SELECT 12.75 AS amount, {2**63 - 1} AS id, 0.49D AS share, '1.5' AS text"
    )
    assert map_types(df, f"amount: {name}; id: {name}").first()[:2] == (
        12.75,
        2**63 - 1,
    )
    for column in ("share", "text"):
        with pytest.raises(OverrideError, match=f"precision and scale for '{column}'"):
            map_types(df, f"{column}: {name}")


def test_unsupported_cast_raises_with_column_name(spark):
    df = spark.sql("SELECT 1 AS id, DATE '2024-01-01' AS day")
    for override in ("id: date", "day: bool"):
        with pytest.raises(
            OverrideError, match=f"column '{override.split(':')[0]}' cannot"
        ):
            map_types(df, TypeMapping(override, on_error="null"))
    with pytest.raises(
        SchemaMismatchError, match="'id' cannot be converted from int to date"
    ):
        TypeMapping().apply(df, {"id": DateType()})


def test_can_convert_matches_spark_cast_support(spark):
    target_types = [*TYPE_ALIASES, DecimalType(12, 2)]
    source_types = [*target_types, ArrayType(DateType()), DayTimeIntervalType()]
    for source_type, target_type in product(source_types, target_types):
        cast_expr = convert(
            f"cast(NULL AS {source_type.simpleString()})", source_type, target_type
        )
        try:
            spark.sql(f"SELECT {cast_expr}")
            assert can_convert(source_type, target_type)
        except AnalysisException:
            assert not can_convert(source_type, target_type)


def test_timestamp_conversions_use_utc_regardless_of_session_time_zone(spark):
    df = spark.sql("""
        SELECT at, at AS clock, at - INTERVAL 3 HOUR AS day, array(struct(map(at, at)), NULL) AS a
        FROM VALUES TIMESTAMP '2024-11-03 05:30:00Z', TIMESTAMP '2024-11-03 06:30:00.5Z' AS t (at)
        """)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = map_types(
            map_types(df, "clock: timestamp_ntz; day: date"), ALL_TEXT
        ).collect()
    assert actual == [
        (ts, ts, "2024-11-03", f"[{{{{{ts} -> {ts}}}}}, null]")
        for ts in ("2024-11-03 05:30:00", "2024-11-03 06:30:00.5")
    ]
