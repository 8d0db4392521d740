"""The byte-level tokenizer, the alignment of two tokenizers and the comparison of sources,
each against plain Python over small rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm import alignment, byte_bpe, divergence
from tests.llm.rows import ODD_ROWS, table


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rank_file():
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A table folder with odd documents of several languages and sources."""
    path = str(tmp_path_factory.mktemp("tables"))
    texts = [text for doc_id, text in ODD_ROWS if doc_id is not None]
    texts += ["an <|endoftext|> </s> <0x0A> mark", "already ▁ marked", "a\x00b  c\n d ", " lead", "x " * 40, "ｆｕｌｌ width"]
    rows = [(number, text, [None, "en", "de"][number % 3], [None, "web", "book", "mail"][number % 4], "x") for number, text in enumerate(texts * 4)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n string").write.parquet(f"{path}/documents.parquet")
    return path


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


PARTS = st.sampled_from(["word", "don't", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "12", "½", "...", "_", "東京", "。", "é", "'s", "-", "'"])


@settings(max_examples=300, deadline=None)
@given(parts=st.lists(PARTS, max_size=60))
def test_pieces_encode_as_the_whole_text(rank_file, parts):
    encoder = small_pieces(rank_file)
    text = "".join(parts)
    ids = encoder.encode(text)
    assert ids == encoder.split.encode_ordinary(text)
    assert encoder.decode(ids) == text.encode()


_small = {}


def small_pieces(rank_file):
    if not _small:
        _small["encoder"] = byte_bpe.ByteEncoder(rank_file, piece_chars=5, run_chars=3)
    return _small["encoder"]


def test_very_long_runs_of_white_space_encode(rank_file):
    encoder = byte_bpe.ByteEncoder(rank_file)
    for text in (" " * 1_000_000, "a" + "\n" * 500_000 + "b", "word " * 200_000):
        assert encoder.decode(encoder.encode(text)) == text.encode()


def test_byte_token_digests(spark, folder, rank_file):
    ranks = byte_bpe.ByteEncoder(rank_file)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks.split._mergeable_ranks, special_tokens={})
    found = by_id(byte_bpe.byte_token_digests_job(spark, folder))
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert len(found) == len(rows)
    for row in rows:
        ids = plain.encode_ordinary(row["text"] or "")
        want = (len(ids), sha256(",".join(map(str, ids)).encode()), sha256((row["text"] or "").encode()))
        assert tuple(found[row["doc_id"]])[1:] == want


def test_byte_bpe_of_odd_and_empty_tables(spark):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rows = byte_bpe.encode_bytes(table(spark, ODD_ROWS), path).collect()
    assert sorted(row["decoded"] for row in rows) == sorted((text or "").encode() for _, text in ODD_ROWS)
    assert byte_bpe.encode_bytes(table(spark, []), path).count() == 0


def plain_alignment(texts):
    """Per document id its numbers and groups, found token by token."""
    first = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    values = alignment.byte_level_values()

    def spans(ids, of):
        at = 0
        for i in ids:
            yield i, at, at + len(of(i))
            at += len(of(i))

    def second_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    def first_bytes(i):
        return bytes(values[c] for c in first.id_to_token(i))

    found, documents_of = {}, Counter()
    for doc_id, text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        joined = [b"".join(map(of, ids)) for of, ids in ((first_bytes, a), (second_bytes, b))]
        if not text or joined != [(" " + text).encode()] * 2:
            found[doc_id] = ([], [], [], "")
            continue
        a_spans, b_spans = list(spans(a, first_bytes)), list(spans(b, second_bytes))
        links, start = [], 0
        for i, begin, end in a_spans:
            while b_spans[start][2] <= begin:
                start += 1
            at = start
            while at < len(b_spans) and b_spans[at][1] < end:
                links.append((i, b_spans[at][0]))
                at += 1
        common = {end for _, _, end in a_spans} & {end for _, _, end in b_spans}
        groups, sides = [], [a_spans[::-1], b_spans[::-1]]
        for close in sorted(common):
            taken = []
            for side in sides:
                ids = []
                while side and side[-1][2] <= close:
                    ids.append(str(side.pop()[0]))
                taken.append(",".join(ids))
            groups.append("|".join(taken))
        found[doc_id] = (a, b, links, ";".join(groups))
        documents_of.update(set(links))
    best = defaultdict(int)
    for (i, _), n in documents_of.items():
        best[i] = max(best[i], n)
    return {
        doc_id: (len(a), len(b), groups.count("|"), len(links), sum(documents_of[link] == best[link[0]] for link in links),
                 sum(documents_of[link] for link in links), groups)
        for doc_id, (a, b, links, groups) in found.items()
    }


@pytest.mark.parametrize("frequent", [alignment.FREQUENT_PAIRS, 3, 0])
def test_alignment_digests(spark, folder, monkeypatch, frequent):
    monkeypatch.setattr(alignment.frequent_pairs, "__defaults__", (frequent,))
    want = plain_alignment([(row["doc_id"], row["text"]) for row in spark.read.parquet(f"{folder}/documents.parquet").collect()])
    found = alignment.tokenizer_alignment_job(spark, folder)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = by_id(found)
    assert len(found) == len(want)
    for doc_id, (*numbers, groups) in want.items():
        assert tuple(found[doc_id])[1:] == (*numbers, groups and sha256(groups.encode()))


def test_alignment_works_in_blocks_and_keeps_the_groups():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as first, open(tokenizer_file("piece_bpe_32k.model"), "rb") as second:
        aligner = alignment.Aligner(first.read(), second.read(), block_stretches=2)
    text = "Unbelievable weather in Reykjavík,  isn't it? \n yes "
    ((_, _, n_groups, n_links, groups, pairs),) = aligner.align([text])
    want = plain_alignment([(1, text)])[1]
    assert (n_groups, n_links, groups.decode()) == (want[2], want[3], want[6])
    assert alignment.unpack_pairs(pairs)[1].sum() == n_links


def test_alignment_of_odd_and_empty_tables(spark):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    assert alignment.align_documents(table(spark, ODD_ROWS), *files).count() == len(ODD_ROWS)
    assert alignment.align_documents(table(spark, []), *files).count() == 0


def plain_divergence(rows, least):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in term.findall(text or "")]
        counts[lang, source].update(words)
        held[lang].update(set(words))
    result = set()
    for lang, documents_of in held.items():
        kept = [word for word, n in documents_of.items() if n >= least]
        sources = {source: counts[lang, source] for of, source in counts if of == lang}
        whole = sum(sources.values(), Counter())

        def shares(counter, kept=kept):
            total = sum(counter[word] for word in kept) + 2 * len(kept)
            return {word: 1 + 10**9 * (counter[word] + 2) // total for word in kept}

        q = shares(whole)
        for source, counter in sources.items():
            p = shares(counter)
            f = lambda other: {word: (p[word] - other[word]) ** 2 // (p[word] + other[word]) for word in kept}
            pairs = {name: sum(f(shares(other)).values()) for name, other in sources.items() if name != source}
            terms = {word: value for word, value in f(q).items() if counter[word] and p[word] > q[word]}
            for part, values, most in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))[:most]
                result |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return result


def test_source_divergence(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "source", "text").collect()
    found = {tuple(row) for row in divergence.source_divergence_job(spark, folder).collect()}
    assert found == plain_divergence(rows, 10)


@pytest.mark.parametrize("first_bytes", [1, 6])
def test_source_divergence_over_several_levels_and_buckets(spark, folder, monkeypatch, first_bytes):
    monkeypatch.setattr(divergence, "BUCKET_COUNTS", 20)
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 8)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = {tuple(row) for row in divergence.source_divergence(docs, min_documents=2, first_bytes=first_bytes).collect()}
    assert found == plain_divergence(docs.select("lang", "source", "text").collect(), 2)


def test_source_divergence_without_kept_terms(spark):
    docs = spark.createDataFrame([("en", "a", "1 2"), ("en", "b", None), (None, None, "word")], "lang string, source string, text string")
    assert {tuple(row) for row in divergence.source_divergence(docs).collect()} == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_stay_exact_for_large_totals():
    import numpy as np

    counts, total = np.array([0, 7, 10**15 - 3, 10**15]), 10**15
    assert divergence.scaled_share(counts, total).tolist() == [1 + 10**9 * n // total for n in counts.tolist()]
