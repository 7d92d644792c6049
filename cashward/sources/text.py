"""Lossless CSV and JSON Lines exports, and a reader that reports every invalid record.

CSV follows RFC 4180 with a header and LF line endings. An empty field is null and a quoted empty
field is the empty string, as in PostgreSQL's ``COPY``, so no string is reserved as a null marker.

A JSON record must include every declared field, even null ones. Otherwise a misspelled field name
would be indistinguishable from a missing value.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from cashward.functions.expressions import first_matching_label
from cashward.sources.schemas import MONEY, TEXT, Layout, SchemaError

FAULT_COLUMNS = ("file", "fault", "record")

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unparsed",
    "dateFormat": "yyyy-MM-dd",
}

# Multiline CSV files are not splittable, so read parallelism is determined by the number
# of files.
_RECORDS_PER_FILE = 1_000_000

# Parse money at a higher scale, or the parser would silently round away fractions of a cent.
_UNROUNDED_MONEY = DecimalType(38, 18)


def write_text(df: DataFrame, path: str, file_format: str) -> None:
    """Write a table to a new directory as ``csv`` or ``json``."""
    df.write.save(
        path,
        file_format,
        maxRecordsPerFile=_RECORDS_PER_FILE,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        **(_CSV_DIALECT if file_format == "csv" else {"ignoreNullFields": False}),
    )


def parse_text(
    spark: SparkSession, path: str, layout: Layout, file_format: str
) -> DataFrame:
    """Parse every record with the layout's schema and flag invalid ones with a validation error.

    ``fault`` is null for valid records. For invalid ones, ``record`` and ``file`` hold the input
    record and its source file. Materialize the result before selecting from it: with column
    pruning, Spark parses only the requested columns and would miss errors in the rest.
    """
    fields = [
        StructField(
            field.name, _UNROUNDED_MONEY if field.dataType == MONEY else field.dataType
        )
        for field in layout.schema
    ]
    schema = StructType([*fields, StructField("unparsed", TEXT)])
    sql_types = layout.sql_types
    read = _read_csv if file_format == "csv" else _read_json
    return (
        read(spark, path, schema)
        .selectExpr("*", f"{_fault_expr(layout, file_format)} AS fault")
        .selectExpr(
            *(
                f"try_cast({name} AS {sql_type}) AS {name}"
                for name, sql_type in sql_types.items()
            ),
            "fault",
            "if(fault IS NULL, NULL, record) AS record",
            "if(fault IS NULL, NULL, file) AS file",
        )
    )


def read_text_strictly(
    spark: SparkSession, path: str, layout: Layout, file_format: str
) -> DataFrame:
    """Read a text export in place, failing the job on the first invalid record."""
    error_expr = (
        "raise_error(concat('Faulty record in ', file, ': ', fault, ': ', record))"
    )
    return parse_text(spark, path, layout, file_format).filter(
        f"if(fault IS NULL, true, {error_expr})"
    )


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    header = spark.read.text(path, lineSep="\n").first()
    if header and header.value.endswith("\r"):
        raise SchemaError(
            f"{path} ends its lines with CR LF. Export it with line feeds alone, since the parser"
            " would otherwise change the line breaks inside values too."
        )
    # The parser marks empty fields with ``nullValue``, so it must never occur in the data.
    options = {"multiLine": True, "enforceSchema": False, "nullValue": uuid.uuid4().hex}
    return spark.read.load(
        path, "csv", schema, **_PARSE_OPTIONS, **_CSV_DIALECT, **options
    ).selectExpr(
        "*",
        "coalesce(unparsed, to_json(struct(*))) AS record",
        "_metadata.file_path AS file",
    )


def _read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse each line twice: with the declared schema, and as a raw variant in ``untyped``."""
    return (
        spark.read.text(path)
        .filter("trim(value) != ''")
        .selectExpr("value AS record", "_metadata.file_path AS file")
        .select("*", F.inline(F.array(F.from_json("record", schema, _PARSE_OPTIONS))))
        .selectExpr(
            "*",
            "try_parse_json(record) AS untyped",
            "json_object_keys(record) AS names",
        )
    )


def _fault_expr(layout: Layout, file_format: str) -> str:
    rules = {"it does not parse as the declared columns": "unparsed IS NOT NULL"}
    for position, (name, _, data_type) in enumerate(layout.columns):
        if file_format == "json":
            rules[f"{name} is missing"] = f"array_contains(names, '{name}') IS NOT TRUE"
        if file_format == "json" and data_type == TEXT:
            json_type = f"schema_of_variant(variant_get(untyped, '$.{name}'))"
            rules[f"{name} is not text"] = (
                f"({json_type} IN ('STRING', 'VOID')) IS NOT TRUE"
            )
        if position < layout.key_size:
            rules[f"{name} is empty"] = f"{name} IS NULL"
        if data_type == MONEY:
            is_lossless = f"try_cast({name} AS {MONEY.simpleString()}) <=> {name}"
            rules[f"{name} has too many digits"] = f"NOT ({is_lossless})"
    return first_matching_label(rules)
