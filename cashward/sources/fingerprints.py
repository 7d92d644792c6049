"""Table fingerprints for detecting changes, even when the size and totals stay the same.

A *content* fingerprint scans every row once and is independent of the file layout.
A *listing* fingerprint reads only file metadata and changes whenever a file is rewritten.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from itertools import zip_longest

from pyspark.sql import DataFrame, Observation

from cashward.functions.digests import ROWS_DIGEST, row_hashes, rows_digest_where
from cashward.functions.expressions import named_columns
from cashward.plans.frames import union_by_name
from cashward.sources import files
from cashward.sources.schemas import TABLES, export_name_expr, get_layouts, deduplicate

EMPTY_FINGERPRINT = "0"


def content_fingerprints(
    tables: Mapping[str, DataFrame], as_loaded: bool = False
) -> dict[str, str]:
    """Fingerprint the rows of several tables in one job. Ledger tables get one per source export.

    With ``as_loaded``, duplicate rows count once. Deduplication shuffles only the row hashes.
    """
    if not tables:
        return {}
    defaults, hashed_dfs = {}, []
    for name, rows in tables.items():
        export_names = (
            [layout.name for layout in get_layouts(name)] if name in TABLES else [name]
        )
        defaults |= dict.fromkeys(export_names, EMPTY_FINGERPRINT)
        label_expr = export_name_expr(name) if name in TABLES else f"'{name}'"
        # Rename columns by position, since the original names may be duplicated or need quoting.
        value_columns = [f"value{position}" for position in range(len(rows.columns))]
        labelled = rows.selectExpr(label_expr, "*").toDF("name", *value_columns)
        hashes = labelled.selectExpr("name", *row_hashes(labelled.drop("name")))
        hashed_dfs.append(deduplicate(name, hashes) if as_loaded else hashes)
    return defaults | dict(
        union_by_name(*hashed_dfs)
        .groupBy("name")
        .agg(*named_columns(digest=ROWS_DIGEST))
        .collect()
    )


def observe_fingerprints(
    observation: Observation, name: str, columns: list[str], rows: DataFrame
) -> DataFrame:
    """Return a ledger table's rows unchanged, observing ``content_fingerprints`` of ``columns``.

    No shuffle may follow: Spark counts a retried task's metrics once only in a job's final stage.
    """
    digest_exprs = {
        layout.name: rows_digest_where(f"{export_name_expr(name)} = '{layout.name}'")
        for layout in get_layouts(name)
    }
    hashed = rows.selectExpr("*", *row_hashes(rows.select(*columns)))
    return hashed.observe(observation, *named_columns(**digest_exprs)).select(
        *rows.columns
    )


def combine_fingerprints(fingerprints: Iterable[str]) -> str:
    """Combine the content fingerprints of a table's parts into one for the whole table."""
    components = zip_longest(
        *(map(int, fingerprint.split("/")) for fingerprint in fingerprints), fillvalue=0
    )
    return "/".join(str(sum(terms)) for terms in components)


def listing_fingerprint(df: DataFrame) -> str:
    """Hash the name, size and modification time of each of a table's input files.

    Moving the files preserves the fingerprint, but copying them does not. A table without input
    files, such as a database table, falls back to a content fingerprint.
    """
    paths = df.inputFiles()
    if not paths:
        return content_fingerprints({"rows": df})["rows"]
    listing = sorted(files.get_file_statuses(df.sparkSession, paths))
    return hashlib.sha256(repr(listing).encode()).hexdigest()
