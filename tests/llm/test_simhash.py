import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.texts import apply_random_edits, generate_text
from tests.support import sort_rows, read_parquet_rows, to_sorted_tuples
from wardflow.llm import components, queries
from wardflow.llm.byte_index import find_close_pairs
from wardflow.llm.simhash import drop_near_duplicates, near_duplicate_groups


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_near_dedup(rows):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and groups[
            a
        ] is not groups[b]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return sort_rows((i, f"{fingerprints[i]:016x}", min(groups[i])) for i, _ in rows)


def test_groups_match_brute_force(docs):
    base = generate_text(0, 400)
    texts = (
        [apply_random_edits(base, i) for i in range(150)]
        + [base] * 30
        + [generate_text(1, 60_000)]
    )
    texts += [
        None,
        "",
        " \t\x0b",
        "One",
        "one\n",
        "a b",
        "A\x0cB",
        "É",
        "é",
        "a\xa0b",
        "a\x1cb",
    ]
    rows = [*enumerate(texts), (0, texts[0])]
    actual = to_sorted_tuples(
        near_duplicate_groups(docs(rows)), "doc_id", "fingerprint", "component_id"
    )
    assert actual == reference_near_dedup(rows)
    assert len({row[2] for row in actual}) < len({row[1] for row in actual}) - 20


def test_keeps_exactly_one_row_per_group(docs):
    a, b, c = (generate_text(seed, 50) for seed in "abc")
    rows = [
        (4, a),
        (2, a.upper().replace("Ë", "ë")),
        (3, b),
        (3, b),
        (None, b),
        (None, c),
    ]
    deduplicated_df = drop_near_duplicates(docs([*rows, (7, None), (8, "")]))
    assert to_sorted_tuples(deduplicated_df) == sort_rows(
        [rows[1], (3, b), (None, c), (7, None)]
    )


@pytest.mark.parametrize(
    ("max_distance", "max_cell_rows"), [(2, 512), (2, 20), (4, 20)]
)
def test_index_returns_each_close_pair_once(table, max_distance, max_cell_rows):
    rng = random.Random(5)
    base_fingerprint = 0xA5F0_0123_4567_89AB
    bits = rng.sample(range(64), 14)
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in bits if rng.random() < 0.3)
        for _ in range(400)
    }
    fingerprints_df = table(
        "fingerprint long",
        [dict(fingerprint=v - (v >> 63 << 64)) for v in fingerprints],
    )
    pairs = to_sorted_tuples(
        find_close_pairs(fingerprints_df, max_distance, max_cell_rows)
    )
    assert sorted(sorted(v % 2**64 for v in pair) for pair in pairs) == [
        [a, b]
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def test_merges_connected_components_across_partitions(table, monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 1)
    path = random.Random(6).sample(range(12_000), 12_000)
    edges = [
        *zip(path, path[1:]),
        *((-1, -n) for n in range(1, 11_000)),
        (50_000, 50_001),
    ]
    edges = table("a long, b long", (dict(a=a, b=b) for a, b in edges))
    components_df = components.connected_components(edges)
    nodes_by_component = {}
    for node, component in to_sorted_tuples(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    expected = [list(range(-10_999, 0)), list(range(12_000)), [50_000, 50_001]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


def test_query_matches_brute_force(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(data_root / "sf0.01", "documents")
    ]
    assert to_sorted_tuples(
        queries.simhash_dedup(spark, str(data_root / "sf0.01"))
    ) == reference_near_dedup(rows)
