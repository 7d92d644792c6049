"""Check every query on the sample corpus against an independently computed result."""

from __future__ import annotations

import hashlib
import html
import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from cashward.llm import queries, sql
from tests.llm import brute_force


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in table(sample_dir, "documents")}


@pytest.fixture(scope="module")
def token_ids(texts, library) -> dict[int, list[int]]:
    encodings = library.encode_batch(list(texts.values()), add_special_tokens=False)
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.passage_digests, sql.PASSAGE_DIGESTS_SQL),
        (queries.highest_inner_products, sql.HIGHEST_INNER_PRODUCTS_SQL),
    ],
    ids=["passages", "inner products"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(statement)
    result = query(spark, sample_dir)
    assert result.columns == expected.columns
    assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())


def test_token_digests_match_reference_tokenizer(spark, sample_dir, token_ids, library):
    expected = {
        (
            doc_id,
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in token_ids.items()
    }
    rows = queries.token_digests(spark, sample_dir).collect()
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_shards_are_balanced_and_colocate_identical_texts(spark, sample_dir, texts):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_content = defaultdict(set)
    for row in rows:
        content = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_content[content].add(row.shard)
    assert sorted(shard_sizes) == list(range(8))
    max_doc_size = max(row.size for row in rows)
    assert all(
        abs(size - shard_sizes.total() / 8) <= max_doc_size
        for size in shard_sizes.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_content.values())


def test_line_dedup_matches_sequential_pass_and_keeps_first_occurrences(
    spark, sample_dir, texts
):
    rows = sorted(queries.line_deduplicated(spark, sample_dir).collect())
    expected = brute_force.deduplicate_chunks(list(texts.items()))
    assert {row.doc_id: row.text or "" for row in rows} == expected
    assert [row.doc_id for row in rows] == sorted(texts)
    retained_lines, seen_texts = set(), set()
    for row in rows:
        text = texts[row.doc_id]
        retained_lines.update((row.text or "").split("\n"))
        assert retained_lines.issuperset(text.split("\n"))
        if text in seen_texts and len(text.strip().split("\n")) > 1:
            assert not row.text.strip()
        seen_texts.add(text)
    assert 0 < sum(row.n_removed > 0 for row in rows) < len(rows) / 3


def test_simhash_groups_match_all_pairs_comparison(spark, sample_dir, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    components = brute_force.components(set(fingerprints.values()), 3)
    first_doc_ids = {}
    expected = [
        (doc_id, f"{value:016x}", first_doc_ids.setdefault(components[value], doc_id))
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert (
        sorted(map(tuple, queries.simhash_groups(spark, sample_dir).collect()))
        == expected
    )


def test_packed_pieces_contain_every_token_once_in_order(spark, sample_dir, token_ids):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    sequence_lengths = Counter()
    tokens_per_doc = Counter()
    for piece in pieces:
        ids = [*token_ids[piece.doc_id], 2]
        assert (piece.start, piece.offset) == (
            tokens_per_doc[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(ids[piece.start : piece.start + piece.length])
        )
        sequence_lengths[piece.sequence_id] += piece.length
        tokens_per_doc[piece.doc_id] += piece.length
    assert tokens_per_doc == {doc_id: len(ids) + 1 for doc_id, ids in token_ids.items()}
    assert [
        doc_id for doc_id, _ in groupby(piece.doc_id for piece in pieces)
    ] == sorted(token_ids)
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 4096
    )
    assert sequence_lengths.total() > 0.98 * 4096 * len(sequence_lengths)


def test_graph_search_recall_is_at_least_90_percent(spark, sample_dir):
    rows = table(sample_dir, "embeddings")
    vectors = {row["vec_id"]: row["embedding"] for row in rows if row["embedding"]}
    ground_truth = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 100 == 0
        for _, vec_id in brute_force.nearest(vectors, query_id, 10)
    }
    actual = queries.nearest_vectors(spark, sample_dir).collect()
    assert len(actual) == len(ground_truth)
    for row in actual:
        distance = math.dist(vectors[row.query_id], vectors[row.vec_id])
        assert row.score == pytest.approx(distance, rel=1e-14)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.9 * len(ground_truth)


def test_page_texts_match_article_content(spark, sample_dir):
    def extract_article(page: str | None) -> str:
        inner_html = "".join(
            re.findall(r"(?s)<article>(.*)</article>", page or "")
        ).replace("<b>", "")
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split(r"<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = table(sample_dir, "pages")
    expected = {
        page["page_id"]: (page["url"], extract_article(page["html"])) for page in pages
    }
    rows = queries.page_texts(spark, sample_dir).collect()
    assert {row.page_id: (row.url, row.text) for row in rows} == expected
    assert len(rows) == len(expected) and all(
        row.n_chars == len(row.text) for row in rows
    )


def test_language_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["text"] and row["lang"]
        for row in table(sample_dir, "documents")
    }
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    eval_rows = [row for row in rows if row.held_out and labels[row.doc_id]]
    is_correct = [row.lang_pred == labels[row.doc_id] for row in eval_rows]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_whitened_components_match_covariance_eigendecomposition(spark, sample_dir):
    embeddings = sorted(
        (row["vec_id"], row["embedding"]) for row in table(sample_dir, "embeddings")
    )
    ids, vectors = zip(*(row for row in embeddings if row[1]))
    x = np.floor(1024 * np.array(vectors)).astype(np.int64) + 100_000
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(x.T, bias=True))
    top_eigenvalues = eigenvalues[:-9:-1]
    expected = (x - x.mean(axis=0)) @ eigenvectors[:, :-9:-1] / np.sqrt(top_eigenvalues)

    result = (
        queries.whitened_components(spark, sample_dir)
        .sort("vec_id", "component")
        .toPandas()
    )
    actual = {name: column.to_numpy().reshape(-1, 8) for name, column in result.items()}
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == range(1, 9)
    ).all()
    assert (actual["n"] == len(x)).all()
    assert (
        actual["deviation"].T == np.square(len(x) * x - x.sum(axis=0)).sum(axis=1)
    ).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(actual["whitened"] * signs, expected, atol=1e-10)
    np.testing.assert_allclose(
        actual["explained"][-1], top_eigenvalues / eigenvalues.sum(), rtol=1e-12
    )
    assert (
        result["identity_error"].nunique() == 1
        and actual["identity_error"][0, 0] < 1e-12
    )


def test_repeated_byte_digests_match_brute_force(spark, sample_dir, texts):
    expected = []
    for doc_id, (retained, spans) in zip(
        texts, brute_force.deduplicate_byte_windows(list(texts.values()), 200)
    ):
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(retained).hexdigest()
        expected.append((doc_id, size, size - len(retained), len(spans), digest))
    rows = queries.repeated_byte_digests(spark, sample_dir).collect()
    assert sorted(map(tuple, rows)) == sorted(expected)
