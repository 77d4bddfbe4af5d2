"""Corpus operators against brute force, library results and round trips, with odd rows among the input.

All texts, names, numbers and messages here are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stackrank.llm import cover_tree, huffman, packing, page_archive, personal_data, piece_scan, quality, quotations, simhash, token_counts, token_files
from stackrank.llm.components import connected_components
from stackrank.llm.pieces import PieceMemo, library_encoder, read_tokenizer, split_pieces, tokenizer_path

SCHEMA = "doc_id long, text string, doc string, ids string"  # two columns have names that operators use themselves
ODD = [
    None, "", " ", "\n\n", "one", "a  b   c\n\n d ", "x" * 5000, "aaaa " * 40, "it's <|endoftext|> here<|endoftext|>", "é́ﬁ① 漢字   \x1c \xa0y",
    "Same words again and again. " * 30, "Same words again and again. " * 30, "\t tabs\tand\r\nreturns ",
]


def words(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["th", "er", "on", "an", "re", "ti", "es"]) for _ in range(rng.randint(1, 5))) + rng.choice(["", "", ",", ".", ".\n"]) for _ in range(count))


TEXTS = ODD + [words(i, 20 + 60 * i) for i in range(12)] + [words(3, 200) + " end"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "d", "i") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def byte_bpe():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_tokenizer(tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library(byte_bpe):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(byte_bpe.decode())


def test_quality_counts_match_plain_python(docs):
    rows = {r.doc["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    for i, text in enumerate(TEXTS):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(own, own[1:], own[2:]))
        inside = {j + k for j in range(len(own) - 2) if windows[tuple(own[j : j + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(own) < 50 or 100 * len(inside) > 50 * len(own))
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_stop_words_are_required_in_listed_languages_only(spark):
    rng = random.Random(1)
    text = " ".join("".join(rng.choices("абвгдежзик", k=6)) for _ in range(80))  # made-up words
    langs = ["ru", "en", "de-AT", None]
    kept = quality.keep_good_documents(spark.createDataFrame([(text, lang) for lang in langs], "text string, lang string"))
    assert [r.lang for r in kept.collect()] == ["ru"]


def test_token_counts_equal_the_library(docs, byte_bpe, library):
    rows = token_counts.count_tokens(docs, byte_bpe).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(TEXTS)}
    assert all(r.n_bytes == len((TEXTS[r.doc_id] or "").encode()) for r in rows)


def test_pieces_give_the_ids_of_whole_texts(byte_bpe, library):
    texts = [*(t or "" for t in TEXTS), "a → b →→ c ★ d", " → ", "x • я Я y →"]  # with the marks that stand between pieces
    assert all(" ".join(split_pieces(t)) == t for t in texts)
    ids, counts = PieceMemo(library_encoder(byte_bpe)).of_texts(texts)
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])


def test_pseudonyms_hide_valid_values_and_keep_their_format(spark):
    card, other = "4111 1111 1111 1111", "4111 1111 1111 1112"  # the second one's check digit is wrong
    texts = [f"Pay {card} or {other}.", f"{card}, born 29.02.1984", "ann@mail.example.org 10.20.30.40 +1 (017) 555-7713", "No data, 3 apples = 4.", None, "", "2023-02-30 stays"]
    out = [r.text for r in personal_data.pseudonymise(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string"), "k").orderBy("id").collect()]
    new = re.match(r"Pay (\d{4} \d{4} \d{4} \d{4}) or " + other, out[0])[1]
    assert new != card and out[1].startswith(new)
    assert re.search(r"born \d\d\.\d\d\.19\d\d$", out[1]) and "29.02.1984" not in out[1]
    assert not re.search(r"ann@|10\.20\.30\.40|555-7713", out[2]) and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}$", out[2])
    assert out[3:] == texts[3:]


def test_pseudonyms_hide_numbers_next_to_other_numbers_and_words(spark):
    # Well-known sample numbers, not those of persons.
    card, account = "4111 1111 1111 1111", "ES91 2100 0418 4502 0005 1332"
    texts = [f"{card}{rest}" for rest in ("", " 12/27", " 123", "-123", " 7 pieces", " 10.20.30.40", " 29.02.1984")] + [f"12 {card} x", f"{card} {card} 99"]
    texts += [f"{account}{rest}" for rest in ("", " EUR", " EURO PAID", " 100 EUR", "\nBIC")] + ["DE89370400440532013000 EUR 5", f"{card[:-1]}2 12/27"]
    out = [r.text for r in personal_data.pseudonymise(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string"), "k").orderBy("id").collect()]
    new, other = out[0], out[9]
    assert new != card and other != account
    assert out[1:5] == [f"{new} 12/27", f"{new} 123", f"{new}-123", f"{new} 7 pieces"]
    assert out[5].startswith(new) and "10.20.30.40" not in out[5] and out[6].startswith(new) and "29.02.1984" not in out[6]
    assert out[7:9] == [f"12 {new} x", f"{new} {new} 99"]
    assert out[10:14] == [f"{other} EUR", f"{other} EURO PAID", f"{other} 100 EUR", f"{other}\nBIC"]
    assert re.fullmatch(r"DE\d{20} EUR 5", out[14]) and out[14] != texts[14] and out[15] == texts[15]


def test_digit_permutation_has_no_collisions(spark):
    rows = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d")).select(personal_data.permute_digits(F.col("d"), "k", "t").alias("p"))
    assert {r.p for r in rows.collect()} == {f"{i:03d}" for i in range(1000)}


def test_near_duplicate_groups_match_all_pairs(docs):
    rows = {r.id: r for r in simhash.group_near_duplicates(docs, 4, 4).collect()}
    prints = []
    for i, text in enumerate(TEXTS):
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[j : j + 4]).encode(), 42) for j in range(max(1, len(own) - 3))] if own else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
        assert rows[i].fingerprint % 2**64 == prints[i]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert [rows[i].component for i in range(len(prints))] == group
    kept = simhash.drop_near_duplicates(docs, 4, 4)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == docs.columns


def test_one_row_of_each_group_stays_if_ids_repeat_or_are_missing(spark):
    a, b, c = words(1, 80), words(2, 80), words(4, 80)
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, c), (None, TEXTS[-1]), (None, TEXTS[-1])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 4).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (3, c), (None, TEXTS[-1])], key=str)


def test_tiles_link_a_large_group_with_few_links():
    base = np.uint64(0x123456789ABCDEF)
    near = np.array([base ^ np.uint64(1 << b) for b in range(64)], np.uint64)
    u, v = simhash.link_tiles(near, near, 4)
    assert len(u) == 2 * len(near) - 1 and set(v) == {0}


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_packing_is_valid_and_close_to_the_least_number_of_bins(seed):
    lengths = np.random.default_rng(seed).integers(1, 900, 700)
    first = packing.best_fit(lengths, 2048)
    bins, offsets = packing.pack_lengths(lengths, 2048)
    assert np.bincount(bins, lengths).max() <= 2048 and len(set(bins)) <= len(set(first))
    assert len(set(bins)) <= -(-lengths.sum() // 2048) + 1
    for b in set(bins):
        own = np.argsort(np.where(bins == b, offsets, 10**9))[: (bins == b).sum()]
        assert offsets[own].tolist() == (np.cumsum(lengths[own]) - lengths[own]).tolist()


def test_packing_fills_sequences_from_the_whole_corpus(spark, byte_bpe):
    counts = np.zeros(2049, np.int64)
    counts[[1100, 948, 300, 2048, 7]] = 70_000, 70_000, 90_001, 500, 12_345
    plan = packing.plan_sequences(counts, 2048)
    lengths = np.repeat(np.arange(2049), counts)
    sequences, offsets = packing.find_places(plan, lengths, np.concatenate([np.arange(n) for n in counts]))
    order = np.lexsort([offsets, sequences])
    ends, same = (offsets + lengths)[order], np.diff(sequences[order]) == 0
    assert (offsets[order][1:][same] == ends[:-1][same]).all() and ends.max() <= 2048 and not offsets[order][1:][~same].any()
    assert len(np.unique(sequences)) == 500 + 70_000 + 15_001  # full pieces, pairs 1100 + 948, and six of 300 with short ones
    # Long texts lie in one partition and short ones in the other.
    texts = spark.createDataFrame([(i, "a " * (69 if i < 40 else 49)) for i in range(80)], "doc_id long, text string").repartitionByRange(2, "doc_id")
    packed = packing.pack_documents(texts, byte_bpe, 128).agg(F.sum("length"), F.countDistinct("sequence_id"), F.countDistinct("sequence_id", "offset"), F.count("*")).first()
    assert packed[1] <= -(-packed[0] // 128) + 1 and packed[2] == packed[3] == 80


def test_packed_pieces_restore_all_ids(docs, byte_bpe, library):
    found = {}
    for r in packing.pack_documents(docs, byte_bpe, 128).orderBy("doc_id", "piece").collect():
        assert r.length <= 128 and r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert found == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("ids", [[], [5], [3] * 1000, [*range(3000), *[7] * 5000]])
def test_huffman_round_trip(ids):
    ids = np.array(ids, np.int64)
    lengths = huffman.code_lengths(np.bincount(ids, minlength=8), 12)
    code = huffman.Code(lengths)
    assert lengths.max() <= 12 and code.decode(*code.encode(ids), len(ids)).tolist() == ids.tolist()


def test_token_files_hold_documents_in_order(spark, docs, byte_bpe, library, scratch):
    token_files.write_token_files(docs, byte_bpe, f"{scratch}/files")
    start = 0
    for i, r in enumerate(token_files.read_token_files(spark, f"{scratch}/files").orderBy("doc_id").collect()):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.doc_id, r.start, ids) == (i, start, [*library.encode(TEXTS[i] or "", add_special_tokens=False).ids, 0])
        start += len(ids)
    token_files.write_token_files(docs.limit(0), byte_bpe, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_chunks_encode_like_whole_texts(docs, byte_bpe):
    model = read_tokenizer(tokenizer_path("piece_bpe_32k.model"))
    library = piece_scan.BytePairModel(model).library
    encoded = piece_scan.encode_texts(docs, model, chunk=700)
    found = {}
    for r in encoded.orderBy("id", "chunk").collect():
        found[r.id] = found.get(r.id, []) + r.ids
    assert found == {i: library.encode(t or "") for i, t in enumerate(TEXTS)}
    restored = {r.id: r.text for r in piece_scan.decode_texts(encoded, model).collect()}
    assert restored == {i: library.decode(library.encode(t or "")) for i, t in enumerate(TEXTS)}


def test_repeated_ids_keep_their_own_pieces(spark, byte_bpe):
    model = read_tokenizer(tokenizer_path("piece_bpe_32k.model"))
    library = piece_scan.BytePairModel(model).library
    rows = [(1, words(5, 300)), (1, words(5, 300)), (1, words(6, 300)), (2, "short"), (2, "short"), (None, words(7, 300)), (None, "x")]
    encoded = piece_scan.encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), model, chunk=700).localCheckpoint()
    found = {}
    for r in encoded.orderBy("row", "chunk").collect():
        found.setdefault((r.row, r.id), []).extend(r.ids)
    assert sorted((str(i), ids) for (_, i), ids in found.items()) == sorted((str(i), library.encode(t)) for i, t in rows)
    restored = piece_scan.decode_texts(encoded, model).collect()
    assert sorted((str(r.id), r.text) for r in restored) == sorted((str(i), t) for i, t in rows)


def test_replies_link_to_the_messages_they_quote(spark):
    rows = [
        (1, 0, "user", "How do I sort  a list?"), (1, 1, "assistant", "> how do I sort a list?\nUse sorted."), (1, 2, "user", "Ann wrote:\n>> How do I sort a list?\n> Use sorted.\nThanks!"),
        (1, 3, "user", "> never said\nWhat?"), (2, 0, None, None), (None, None, "user", "> x"), (2, 1, "user", "a > b"), (2, 1, "user", "a > b"),
    ]
    out = quotations.build_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(out) == len(rows)
    found = {(r.conv_id, r.turn): (r.text, r.reply_to, r.quote_levels) for r in out}
    assert found[1, 1] == ("Use sorted.", 0, 1) and found[1, 2] == ("Thanks!", 1, 2) and found[1, 3] == ("What?", None, 1)
    assert found[2, 0] == ("", None, 0) and found[2, 1] == ("a > b", None, 0)


def linked(spark, *texts):
    """reply_to and quotes of one conversation with these made-up messages."""
    rows = [(1, i, "user", t) for i, t in enumerate(texts)]
    out = quotations.link_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("turn").collect()
    return [r.reply_to for r in out], [[tuple(q) for q in r.quotes or []] for r in out]


def test_replies_link_to_the_messages_they_quote_in_part(spark):
    replies, quotes = linked(
        spark, "Hello all\nWhere do we meet? I can\nbring the maps.\n\nAnn", "> Where do we meet?\nAt the bridge.\n> I can bring the maps.\nPlease do.",
        ">> Where do we meet?\n> At the bridge.\nFine.\n>> I can bring the maps.\n> Please do.\nI will.", "> Fine.\n> I will.\nGood.", "> I can bring\n> the maps.\nTwo, please.", ">> Please do.\n> (cut)\nOh.",
    )
    assert replies == [None, 0, 1, 2, 0, 1]
    assert quotes[2] == [(1, 1), (2, 0)]


def test_replies_link_to_the_latest_of_equal_messages(spark, monkeypatch):
    texts = ["Yes", "No", "Yes", "> yes\nSure?", "Yes", "Well", "Hm", "> No\nWhy?", "> Yes\nFine.", "> Why?\nYes", "> Yes\nYes"]
    for turns in (2, 256):  # with sources in the same and in earlier blocks
        monkeypatch.setattr(quotations, "TURNS", turns)
        assert linked(spark, *texts)[0] == [None, None, None, 2, None, None, None, 1, 4, 7, 9]


def test_interleaved_threads_are_told_apart(spark):
    texts = ["Tea?", "Maps?", "> Tea?\nGreen.", "> Maps?\nTwo.", "> Green.\nGood."]  # made-up turns of two threads
    texts += [f"> {'Good.' if i == 0 else f'Step {i - 1}.'}\nStep {i}." for i in range(9)]
    rows = [(1, i, "user", t) for i, t in enumerate(texts)] + [(2, 0, "user", "Tea?"), (None, 3, "user", "> Tea?"), (2, None, "user", "> Tea?")]
    out = quotations.build_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.thread, r.turn) for r in out if r.conv_id == 1] == [(0, t) for t in (0, 2, *range(4, 14))] + [(1, 1), (1, 3)]
    assert sorted((r.conv_id or 0, r.turn or 0, r.thread or 0) for r in out if r.conv_id != 1) == [(0, 3, 3), (2, 0, 0), (2, 0, 0)]


def test_nearest_vectors_match_all_scores(spark):
    rng = np.random.default_rng(0)
    vectors = np.round(rng.normal(size=(400, 5)), 1)  # rounded, so that scores tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0]), (1002, [float("nan")] * 5), (1003, [])]
    found = {}
    for r in cover_tree.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    whole = np.floor(1024 * vectors)
    for q in range(0, 400, 50):
        assert found.pop(q) == sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:10]
    assert not found


def test_archives_store_repeated_pages_once(spark, scratch):
    long = "<p>long</p>" * 200
    pages = [(1, "http://a.example/", long), (2, "http://b.example/\nx", long), (3, None, "short"), (4, "u", "short"), (5, "u", None), (6, "u", long + "ü")]
    page_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), f"{scratch}/w")
    stored = page_archive.read_archive(spark, f"{scratch}/w")
    rows = {r.page_id: r for r in stored.collect()}
    assert {i: (r.warc_type, r.refers_to_page) for i, r in rows.items()} == {i: ("revisit", 2) if i == 1 else ("response", None) for i in range(1, 7)}
    assert all(bytes(rows[i].payload).decode() == (html or "") for i, _, html in pages if i != 1)
    assert [r.page_id for r in stored.filter("warc_type = 'revisit'").collect()] == [1]
    split = spark.read.format("warc").option("splitBytes", 1).load(f"{scratch}/w")
    assert split.count() == 6 and split.rdd.getNumPartitions() == 6
