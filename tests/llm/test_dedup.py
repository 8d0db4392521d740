"""Exact, near and passage de-duplication against brute force."""

import hashlib
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.exact_dedup import exact_duplicates
from ordermart.llm.simhash import links_within, simhash_components
from ordermart.llm.substring_dedup import packed_requests, remove_repeated_passages, repeated_spans
from tests.llm.rows import ODD_ROWS, table


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", "", text or "")


def order(row):
    return tuple((value is not None, value) for value in row)


@pytest.mark.parametrize("digest_all", [True, False])
def test_exact_duplicates(spark, digest_all):
    groups = defaultdict(list)
    for doc_id, text in ODD_ROWS:
        groups[plain(text)].append((doc_id is not None, len(text or ""), -(doc_id or 0), doc_id))
    expected = []
    for doc_id, text in ODD_ROWS:
        group = groups[plain(text)]
        keep = max((length, known, order, kept) for known, length, order, kept in group)[3]
        expected.append((doc_id, keep, len(group), doc_id == keep, hashlib.sha256(plain(text).encode()).hexdigest()))
    found = [tuple(row) for row in exact_duplicates(table(spark, ODD_ROWS), digest_all=digest_all).collect()]
    if not digest_all:
        sizes = {row[4]: row[2] for row in expected}
        assert all(sizes[row[4]] == row[2] if row[4] else row[2] == 1 for row in found)
        expected, found = [row[:4] for row in expected], [row[:4] for row in found]
    assert sorted(found, key=order) == sorted(expected, key=order)


def test_more_characters_win_then_the_smaller_id(spark):
    rows = [(5, "a b"), (3, "a  b"), (4, "ab  "), (9, "ab")]
    found = {row.doc_id: row.keep_id for row in exact_duplicates(table(spark, rows)).collect()}
    assert found == {5: 3, 3: 3, 4: 3, 9: 3}


def test_passages_that_earlier_documents_hold_are_removed(spark):
    first = {}
    for doc_id, text in ODD_ROWS:
        words = (text or "").split()
        for at in range(len(words) - 12):
            window = tuple(words[at : at + 13])
            if doc_id is not None:
                first[window] = min(first.get(window, doc_id), doc_id)
    expected = []
    for doc_id, text in ODD_ROWS:
        words, gone = (text or "").split(), set()
        for at in range(len(words) - 12):
            if doc_id is not None and first[tuple(words[at : at + 13])] < doc_id:
                gone.update(range(at, at + 13))
        kept = " ".join(word for at, word in enumerate(words) if at not in gone)
        expected.append((doc_id, kept, len(words), len(gone)))
    found = [tuple(row) for row in remove_repeated_passages(table(spark, ODD_ROWS)).collect()]
    assert sorted(found, key=order) == sorted(expected, key=order)


def test_a_line_that_all_documents_share_does_not_fill_one_bucket(spark):
    line = [f"shared{i}" for i in range(20)]
    rows = [(i, 0, " ".join([f"a{i}x{j}" for j in range(20)] + line + [f"b{i}x{j}" for j in range(20)])) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, mark long, text string")
    requests, buckets = packed_requests(docs, 13, bucket_bytes=20_000)
    sizes = [row["size"] for row in requests.where("bucket >= 0").groupBy("bucket").agg(F.sum("n_bytes").alias("size")).collect()]
    assert buckets > 30 and max(sizes) < 3 * sum(sizes) / buckets
    covered = defaultdict(set)
    for row in repeated_spans(docs, 13, bucket_bytes=20_000).collect():
        covered[row.doc_id].update(range(row.first, row.end))
    assert covered == {i: set(range(20, 40)) for i in range(1, 2000)}


def simple_print(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[at : at + size]) for at in range(max(len(words) - size + 1, 1))] if words else []
    ones = [sum(xxhash.xxh64_intdigest(shingle, 42) >> bit & 1 for shingle in shingles) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if ones[bit] * 2 > len(shingles))


def test_simhash_components(spark):
    rows = [row for row in ODD_ROWS if row[0] != 12] + [(20 + i, " ".join(f"w{j}" for j in range(40) if j != i)) for i in range(12)]
    prints = [simple_print(text) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = [(doc_id, value, least[g]) for (doc_id, _), value, g in zip(rows, prints, group, strict=True)]
    found = [(row.doc_id, row.fingerprint % (1 << 64), row.component_id) for row in simhash_components(table(spark, rows)).collect()]
    assert sorted(found, key=order) == sorted(expected, key=order)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_ball_links_connect_what_all_pairs_connect(spark, distance):
    values = [0, 1, 3, 7, 15, 1 << 20, 7 << 30, 7 << 31, (1 << 62) + 5, 0b1010101, 0b1010010]
    prints = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    pairs = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= distance]
    links = links_within(prints, distance)
    assert all((values[row.u] ^ values[row.v]).bit_count() <= distance for row in links.collect())
    expected = connected_components(spark.createDataFrame(pairs, "u long, v long")).collect()
    assert sorted(connected_components(links).collect()) == sorted(expected)


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "u long, v long")
    assert dict(connected_components(chain).collect()) == {i: 0 for i in range(1, 61)} | {101: 100}


def test_empty_tables(spark):
    empty = table(spark, [])
    assert exact_duplicates(empty).count() == remove_repeated_passages(empty).count() == simhash_components(empty).count() == 0
