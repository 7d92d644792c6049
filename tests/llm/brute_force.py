"""Brute-force reference implementations that share no code with the operators under test."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, compress, pairwise, product

import xxhash

Doc = tuple[int | None, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_columns = zip(*(format(value, "064b") for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def components(fingerprints: set[int], max_distance: int) -> dict[int, frozenset[int]]:
    """Map each unsigned fingerprint to its connected component under Hamming distance."""
    component_of = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (left ^ right).bit_count() <= max_distance and right not in component_of[
            left
        ]:
            merged = component_of[left] | component_of[right]
            component_of.update(dict.fromkeys(merged, merged))
    return component_of


def deduplicate_word_windows(docs: list[Doc], window_size: int) -> list[list[str]]:
    """Return each document's words, excluding windows that also occur under a smaller doc ID."""

    def get_windows(text: str | None) -> list[str]:
        words = split_words(text)
        return [
            " ".join(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    min_doc_id: dict[str, float] = defaultdict(lambda: math.inf)
    for doc_id, text in docs:
        for window in get_windows(text) if doc_id is not None else ():
            min_doc_id[window] = min(min_doc_id[window], doc_id)
    deduplicated = []
    for doc_id, text in docs:
        doc_windows = get_windows(text) if doc_id is not None else []
        starts = [
            i for i, window in enumerate(doc_windows) if min_doc_id[window] < doc_id
        ]
        covered = {position for i in starts for position in range(i, i + window_size)}
        deduplicated.append(
            [word for i, word in enumerate(split_words(text)) if i not in covered]
        )
    return deduplicated


def nearest(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[float, int]]:
    candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
    return sorted(
        (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
        for vec_id in candidate_ids
    )[:k]


def deduplicate_byte_windows(
    texts: list[str | None], window_size: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Remove all copies of repeated windows; return each text's remaining bytes and removed spans."""

    def get_windows(data: bytes) -> list[bytes]:
        return [data[i : i + window_size] for i in range(len(data) - window_size + 1)]

    encoded = [(text or "").encode() for text in texts]
    counts = Counter(window for data in encoded for window in get_windows(data))
    results = []
    for data in encoded:
        keep_mask = bytearray(b"\1" * len(data))
        for i, window in enumerate(get_windows(data)):
            if counts[window] > 1:
                keep_mask[i : i + window_size] = bytes(window_size)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results.append((bytes(compress(data, keep_mask)), spans))
    return results


def find_turn_faults(turns: list[tuple[str | None, str | None]]) -> list[str | None]:
    faults = []
    for i, (role, text) in enumerate(turns):
        non_whitespace = "".join(split_words(text))
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in turns[:i]:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def enumerate_repairs(
    role_codes: str, faults: list[str | None]
) -> list[tuple[int, str]]:
    """Return the cost and audit string of every valid repair. Only feasible for a few turns."""
    insertions = [("I" * len(roles), roles) for roles in ("", "u", "a", "ua", "au")]
    choices = [insertions]
    for role_code, fault in zip(role_codes, faults):
        keep_edits = (
            []
            if fault in ("blank", "duplicate")
            else [("K", role_code), ("R", "u"), ("R", "a")]
        )
        choices += [[("D", ""), *keep_edits], insertions]
    repairs = []
    for edits in product(*choices):
        audit, roles = map("".join, zip(*edits))
        if re.fullmatch("(s?(ua)+)?", roles):
            num_truncated = sum(
                f == "truncated" and e != "D"
                for f, e in zip(faults, audit.replace("I", ""))
            )
            num_changes = audit.count("R") + audit.count("I")
            repairs.append(
                (3 * num_changes + 4 * audit.count("D") + 3 * num_truncated, audit)
            )
    return repairs


def conversation_report(rows: list[tuple[int | None, str | None, str | None]]) -> tuple:
    """Return gap, fault and illegal-pair counts, cost, audit and digest for (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    turns = [row[1:] for row in rows]
    faults = find_turn_faults(turns)
    role_codes = [(role or "?")[0] for role, _ in turns]
    legal_transitions = {"^s", "^u", "su", "ua", "au"}

    @cache
    def find_best_repair(i: int, prev_role: str, num_inserted: int = 0) -> tuple:
        candidates = (
            [(0, "", ())]
            if i == len(turns) and prev_role in "^a"
            else [(math.inf, "", ())]
        )

        def add_candidate(cost: int, edit: str, role: str | None, text: str) -> None:
            if role and prev_role + role[0] in legal_transitions:
                suffix = (
                    find_best_repair(i, role[0], num_inserted + 1)
                    if edit == "I"
                    else find_best_repair(i + 1, role[0])
                )
                candidates.append(
                    (cost + suffix[0], edit + suffix[1], (f"{role}:{text}", *suffix[2]))
                )

        for role in ("user", "assistant") if num_inserted < 3 else ():
            add_candidate(3, "I", role, "")
        if i < len(turns):
            cost, audit, lines = find_best_repair(i + 1, prev_role)
            candidates.append((cost + 4, f"D{audit}", lines))
            if faults[i] in (None, "truncated"):
                truncation_cost = 3 * bool(faults[i])
                add_candidate(truncation_cost, "K", *turns[i])
                for role in ("user", "assistant"):
                    add_candidate(truncation_cost + 3, "R", role, turns[i][1])
        return min(candidates)

    for i, prev_role in product(reversed(range(len(turns))), "^sua"):
        find_best_repair(i, prev_role)
    cost, audit, lines = find_best_repair(0, "^")
    turn_numbers = {row[0] for row in rows} - {None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a + b not in legal_transitions for a, b in pairwise(role_codes)),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def deduplicate_chunks(docs: list[tuple[int, str]]) -> dict[int, str]:
    """Chunk documents in ID order at local minima of a two-line hash and drop chunks already seen."""
    seen, cleaned = set(), {}
    for doc_id, text in sorted(docs):
        lines, dropped, chunk = text.encode().split(b"\n"), set(), []
        non_blank = [i for i, line in enumerate(lines) if line.strip()]
        hashes = [0, *(xxhash.xxh3_64_intdigest(lines[i]) for i in non_blank)]
        pair_hashes = [
            (prev * 0x9E3779B97F4A7C15 + curr) % 2**64
            for prev, curr in pairwise(hashes)
        ]
        for position, i in enumerate(non_blank):
            chunk.append(i)
            remaining = len(non_blank) - position - 1
            is_local_min = pair_hashes[position] == min(
                pair_hashes[max(position - 1, 0) : position + 2]
            )
            if len(chunk) > 1 and (remaining == 0 or remaining > 1 and is_local_min):
                content = tuple(lines[chunk[0] : i + 1])
                dropped.update(range(chunk[0], i + 1) if content in seen else ())
                seen.add(content)
                chunk = []
        retained_lines = (line for i, line in enumerate(lines) if i not in dropped)
        cleaned[doc_id] = b"\n".join(retained_lines).decode()
    return cleaned
