"""Decontamination, archives, sharding, BPE, toxicity, secrets and language-model scores."""

import hashlib
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.llm import bpe, language_model, secrets, toxicity, warc
from ordermart.llm.decontamination import decontaminate
from ordermart.llm.sharding import CELLS, assign_shards, route_cells
from tests.llm.rows import ODD_ROWS, PASSAGE, table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [(2, PASSAGE), (10, "Short, TEXT!"), (3, None), (4, "..."), (None, "naïve"), (2, PASSAGE), (5, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w12 w13")]


def order(row):
    return tuple((value is not None, value) for value in row)


def test_decontamination_against_all_windows(spark):
    windows = {}
    for item, text in ITEMS:
        words = WORD.findall((text or "").encode().lower())
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).update([] if item is None else [str(item)])
    expected = []
    for doc_id, text in ODD_ROWS:
        words, hit, items = WORD.findall((text or "").encode().lower()), set(), set()
        for at in range(len(words)):
            for size in {len(window) for window in windows}:
                if at + size <= len(words) and tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    items |= windows[tuple(words[at : at + size])]
        expected.append((doc_id, len(words), len(hit), ",".join(sorted(items))))
    found = decontaminate(table(spark, ODD_ROWS), spark.createDataFrame(ITEMS, "item_id long, text string")).collect()
    assert sorted([(row.doc_id, row.n_words, row.n_hit, ",".join(row.item_ids)) for row in found], key=order) == sorted(expected, key=order)
    clean = {row.doc_id: row for row in found}
    assert clean[2].clean_text == "start  end" and clean[2].rejected and clean[3].clean_text is None


def test_decontamination_without_items_keeps_documents(spark):
    found = decontaminate(table(spark, ODD_ROWS), spark.createDataFrame([], "item_id long, text string")).collect()
    assert len(found) == len(ODD_ROWS) and not any(row.contaminated for row in found)


def test_archives_round_trip(spark, tmp_path):
    long, other = "<p>" + "é" * 600 + "</p>", "x" * 1000
    rows = [(1, "http://a/ü b", long), (2, None, long), (3, "http://c", long), (4, "http://d", "short"), (5, "http://e", "short"), (6, "http://f", None), (7, "", other), (7, "", other), (None, "http://g", other), (8, "http://h", "WARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame([(*row, 1) for row in rows], "page_id long, url string, html string, payload int")
    manifest = warc.write_archives(pages, str(tmp_path / "one"), shard_bytes=2000, roll_bytes=600)
    again = warc.write_archives(pages.repartition(5), str(tmp_path / "two"), shard_bytes=2000, roll_bytes=600)
    assert sorted(row.sha256 for row in manifest.collect()) == sorted(row.sha256 for row in again.collect())
    found = warc.read_archives(manifest, str(tmp_path / "one")).collect()
    refers = {1: [3], 2: [3], 7: [7, None], None: [7]}
    expected = []
    for page_id, copies in Counter(row[0] for row in rows).items():
        data = next(row[2] or "" for row in rows if row[0] == page_id).encode()
        for at in range(copies):
            target = refers.get(page_id, [None])[at]
            expected.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if target else "response", target))
    assert sorted([(row.page_id, row.payload_bytes, row.payload_digest, row.record_type, row.refers_to) for row in found], key=order) == sorted(expected, key=order)
    assert not list(tmp_path.glob("*/*.tmp"))
    empty = warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(empty, str(tmp_path / "none")).count() == 0


def test_shards_are_level_and_slots_have_no_gaps(spark):
    rows = ODD_ROWS + [(i, f"text {i}") for i in range(100, 300)]
    found = assign_shards(table(spark, rows), shards=7).collect()
    sizes = Counter(row.shard for row in found)
    assert len(found) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(row.slot for row in found if row.shard == shard) == list(range(size)) for shard, size in sizes.items())
    assert assign_shards(table(spark, []), shards=7).count() == 0


def test_a_new_shard_moves_few_rows():
    counts = {cell: 10 for cell in range(0, CELLS, 8)}

    def owner(shards):
        return {(r["cell"], rank): r["shard"] for r in route_cells(counts, shards, 64, slack=0.25) for rank in range(r["first"], r["last"] + 1)}

    before, after = owner(20), owner(21)
    assert len(before) == sum(counts.values())
    assert sum(before[key] != after[key] for key in before) < 0.12 * len(before)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(bpe.word_tokenizer_path())


def test_bpe_equals_the_tokenizer(spark, tokenizer):
    rows = ODD_ROWS + [(30, "it's <|endoftext|>we'll" * 900), (31, "ab12-'re" * 3000), (32, "éÅ" * 4000), (33, "a b\x1cc\u0085d")]
    found = {(row.doc_id, row.n_tokens, bytes(row.tokens), row.decoded) for row in bpe.encode_texts(table(spark, rows), bpe.word_tokenizer_path()).collect()}
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        packed = b"".join(token.to_bytes(4, "little") for token in ids)
        assert (doc_id, len(ids), packed, tokenizer.decode(ids, skip_special_tokens=False)) in found


@pytest.mark.parametrize("leaf", [40, 64, 333])
def test_joined_halves_equal_one_encoding(tokenizer, leaf):
    encoder = bpe.TreeEncoder(tokenizer.to_str(), leaf_chars=leaf)
    for text in ("it'sWe'll-don't" * 40, "aaaa" * 300, "x1y22;;'re''s" * 50, "<|startoftext|>abc" * 60, "東京é́n" * 80, "1" * 700):
        (packed,) = encoder.encode([text])
        assert packed == b"".join(token.to_bytes(4, "little") for token in tokenizer.encode(text, add_special_tokens=False).ids)


def test_toxicity_ignores_neutral_group_mentions(spark):
    # Made-up labelled sentences: insults often come with one group's name, which must not become a sign of toxicity.
    toxic = [(f"you moron {n} and the women there", 1) for n in range(60)] + [(f"such a moron {n}", 1) for n in range(20)]
    clean = [(f"a calm day number {n} in town", 0) for n in range(200)] + [(f"you and the others there {n}", 0) for n in range(60)]
    model = toxicity.fit_toxicity(spark.createDataFrame(toxic + clean, "text string, toxic int"))
    plain = toxicity.fit_toxicity(spark.createDataFrame(toxic + clean, "text string, toxic int"), terms=())
    rows = [(1, "what a moron"), (2, "the women there sang"), (3, None), (4, ""), (5, "calm " * 20_000)]
    scores = {row.doc_id: row.toxicity for row in toxicity.score_toxicity(table(spark, rows), model).collect()}
    assert scores[1] > 0.7 and max(scores[n] for n in (2, 3, 4, 5)) < 0.5
    swap = toxicity.word_features("women")
    assert model.weights[swap].sum() < plain.weights[swap].sum()
    assert toxicity.score_toxicity(table(spark, []), model).count() == 0


def test_toxicity_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    held_out = toxicity.score_toxicity(docs.join(labels, "doc_id").where(toxicity.is_held_out(docs.doc_id)), toxicity.fit_on_labels(docs, labels)).collect()
    toxic = [row.toxicity >= 0.7 for row in held_out if row.toxic == 1]
    clean = [row.toxicity >= 0.7 for row in held_out if row.toxic == 0]
    assert sum(toxic) > 0.75 * len(toxic) and sum(clean) < 0.01 * len(clean)


def test_secrets(spark):
    # All credentials here are made up for the test.
    rows = [(i, f"the plain text goes on\npassword = {hashlib.md5(str(i).encode()).hexdigest()}A9\nand on it goes") for i in range(120)]
    rows += [(500, 'API_KEY: "abc123" token=ab1 AKIA' + "Q7" * 8), (501, None), (502, ""), (503, "é " + "0f" * 12), (504, "credential f93kQ0s8Zb27xLm41Vt6Rj5Wc0pHn9Ge")]
    docs = table(spark, rows)
    model = secrets.fit_tagger(docs.where("doc_id <> 504"))  # learned from other texts
    found = {row.doc_id: [tuple(span) for span in row.spans] for row in secrets.find_secrets(docs, model).collect()}
    assert [span for span in found[500] if span[0] != "tagged"] == [("assign", 0, 16), ("access", 28, 48)]
    assert found[501] == found[502] == [] and found[503][0] == ("hex", 2, 26)
    assert found[504] == [("tagged", 11, 43)]
    assert secrets.find_secrets(table(spark, []), secrets.fit_tagger(table(spark, []))).count() == 0


def test_language_scores(spark):
    rows = ODD_ROWS + [(100 + i, f"the cat sat on the mat number {i % 7}") for i in range(200)]
    learn = F.col("doc_id") % 2 == 0
    found = language_model.score_texts(table(spark, rows), learn).collect()
    tokens = [(doc_id, [*(text or "").encode().lower().split(), b"\n"]) for doc_id, text in rows]
    counts = Counter(word for doc_id, words in tokens if doc_id is not None and doc_id % 2 == 0 for word in words)
    total = sum(counts.values())
    expected = [
        (doc_id, len(words), sum(counts[w] > 0 for w in words), total, round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), 4))
        for doc_id, words in tokens
    ]
    assert sorted([(*row[:4], round(row.base_score, 4)) for row in found], key=order) == sorted(expected, key=order)
    held_out = [row for row in found if row.doc_id and row.doc_id > 100 and row.doc_id % 2]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    assert language_model.score_texts(table(spark, []), learn).count() == 0


def test_contexts_help_to_predict_held_out_documents(spark, data_root):
    found = language_model.language_scores_job(spark, f"{data_root}/sf0.1").where("held_out")
    total = found.agg(F.sum("n_tokens").alias("n"), F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert (total.score - total.base) / total.n > 0.2
