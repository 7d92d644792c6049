"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key spans kept digest offset weight sources spread copy row host blocks subtrees deleted "
    "fingerprint count _salt _range _carried0 a.b"
).split()

_SYLLABLES = {
    "plain": "ka lo mi nu pe ra si tu vo we".split(),
    "harsh": "zch grx tsk brz dwq fjö ürk äsch".split(),
    "cyrillic": "да не во ки жу ря по лы".split(),
    "greek": "λο γο συ φι".split(),
}


def frame(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
):
    """Create a DataFrame from the rows, with up to three partitions."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the conflicting columns and any extras, each holding its own name as a literal."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def generate_text(num_words: int, seed: object, language: str = "plain") -> str:
    rng = Random(f"{seed}")
    syllables = _SYLLABLES[language]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def lines(count: int, seed: object) -> list[str]:
    return [generate_text(8, (seed, i)) for i in range(count)]
