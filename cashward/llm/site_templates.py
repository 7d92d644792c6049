"""Extract the main text of web pages by removing site template boilerplate.

Each page is parsed once into text blocks and hashed subtrees. Spark counts how many of a host's
pages contain each subtree, and frequent subtrees are removed (Gibson, Punera and Tomkins, "The
volume and evolution of web page templates", WWW 2005). Frequency counts miss boilerplate that
differs on every page, such as ads and reader comments, so elements that the markup identifies as
non-article content are removed as well.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cashward.llm.frames import PassthroughColumns, expand_struct, store
from cashward.llm.html_outline import parse_outline
from cashward.llm.tasks import map_column
from cashward.plans.skew import lookup_join

_SUBTREE_TYPE = pa.struct(
    [
        ("digest", pa.int64()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("in_article", pa.bool_()),
    ]
)
_OUTLINE_TYPE = pa.struct(
    [("blocks", pa.list_(pa.string())), ("subtrees", pa.list_(_SUBTREE_TYPE))]
)

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum number and fraction of a host's distinct pages that must contain a subtree."""

    min_pages: int
    min_share: float

    def is_met(self) -> Column:
        page_count = F.col("pages")
        return (page_count >= self.min_pages) & (
            page_count / F.col("host_pages") >= self.min_share
        )


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for template removal. Stricter inside articles, which may quote each other."""

    around_article: RecurrenceThreshold = RecurrenceThreshold(
        min_pages=2, min_share=0.05
    )
    in_article: RecurrenceThreshold = RecurrenceThreshold(min_pages=5, min_share=0.8)


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Replace ``html`` with its main ``text`` and add ``n_template``, the removed subtree count.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines; ``<br>`` ends a block. Large or malformed pages are parsed in
    full.

    Null or empty HTML produces empty text. A page whose ``url`` is null or has no host has no
    template. Duplicate rows get the same result and, like any pages with the same article, are
    counted once. Other columns pass through unless their names collide with an added column. Empty
    input returns an empty result.
    """
    passthrough = PassthroughColumns(pages, "url", "html")
    outlines = store(parse_page_outlines(passthrough.rows))
    templates_by_host = (
        find_site_templates(outlines, rules)
        .groupBy("host")
        .agg(
            F.expr("collect_list(digest) FILTER (WHERE around_article)").alias(
                "around"
            ),
            F.expr("collect_list(digest) FILTER (WHERE in_article)").alias("inside"),
        )
    )
    deleted_subtrees_sql = "filter(subtrees, s -> array_contains(if(s.in_article, inside, around), s.digest))"
    retained_indices_sql = """
        array_except(
            transform(blocks, (block, at) -> at),
            flatten(transform(deleted, s -> sequence(s.start, s.end - 1)))
        )"""
    result = (
        lookup_join(
            outlines,
            store(templates_by_host),
            ["host"],
            "struct(url, subtrees.digest)",
            "left",
        )
        .withColumn("deleted", F.expr(deleted_subtrees_sql))
        .withColumn(
            "text",
            F.expr(
                f"array_join(transform({retained_indices_sql}, at -> blocks[at]), '\\n')"
            ),
        )
        .withColumn("n_template", F.size("deleted"))
    )
    return passthrough.restore(result, "text", "n_template")


def parse_page_outlines(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with its ``blocks`` and ``subtrees``, and extract ``host`` from ``url``."""

    def parse_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [parse_outline(html or "") for html in html_batch.to_pylist()],
            _OUTLINE_TYPE,
        )

    parsed = map_column(
        F.col("html"), parse_batch, from_arrow_type(_OUTLINE_TYPE).simpleString()
    )
    host = F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    return pages.select("*", host.alias("host"), expand_struct(parsed)).drop("html")


def find_site_templates(outlines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the recurring subtrees per ``host``, with ``digest``, ``pages`` and a flag per rule.

    The number of rows per host is at most its mean subtrees per page divided by the smaller
    ``min_share``.
    """
    distinct_pages = (
        outlines.where("host IS NOT NULL AND size(subtrees) > 0")
        .groupBy("host", F.xxhash64("blocks"))
        .agg(F.min(F.array_distinct("subtrees.digest")).alias("digests"))
    )
    # Append a null sentinel digest to every page so the same aggregation counts pages per host.
    digest_counts = store(
        distinct_pages.selectExpr(
            "host", "explode(array_append(digests, NULL)) AS digest"
        )
        .groupBy("host", "digest")
        .agg(F.count("*").alias("pages"))
        .where(
            F.col("pages")
            >= min(rules.around_article.min_pages, rules.in_article.min_pages)
        )
    )
    host_page_counts = digest_counts.where("digest IS NULL").selectExpr(
        "host", "pages AS host_pages"
    )
    return (
        lookup_join(
            digest_counts.where("digest IS NOT NULL"),
            host_page_counts,
            ["host"],
            "digest",
        )
        .withColumn("around_article", rules.around_article.is_met())
        .withColumn("in_article", rules.in_article.is_met())
        .where("around_article OR in_article")
    )
