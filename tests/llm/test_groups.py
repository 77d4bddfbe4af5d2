"""Groups of overlapping documents, spelling variants and shared openings against brute force. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stackrank.llm import cover_tree, minhash, prefix_trie, simhash, spelling

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdeé", k=RNG.randint(2, 6))) for _ in range(300)]


def edited(words, changes):
    words = list(words)
    for _ in range(changes):
        words[RNG.randrange(len(words))] = RNG.choice(VOCABULARY)
    return words


def word_pairs(text):
    words = (text or "").encode().lower().split()
    return {tuple(words)} if len(words) == 1 else set(zip(words, words[1:]))


def components(sets, percent):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and 100 * both >= percent * (len(a) + len(sets[j]) - both) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def test_overlapping_documents_match_brute_force(spark):
    base = RNG.choices(VOCABULARY, k=120)
    near = [" ".join(edited(base, n)) for n in range(14) for _ in range(6)]  # around the threshold, so that chains matter
    other = [" ".join(RNG.choices(VOCABULARY, k=k)) for k in range(1, 40)]
    texts = [None, "", " \n", "one", "ONE", "one two", "two one", "a b c d e f", "a b c d e  F", "é É", *near, *other, *other[:5], "long " + " ".join(map(str, range(30_000)))]
    rows = [(i, text, 0, "s") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long, set string").repartition(5)
    got = {r.id: (r["size"], r.component) for r in minhash.group_near_duplicates(docs).collect()}
    sets = [word_pairs(t) for t in texts]
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, components(sets, 80)))}


def test_repeated_and_missing_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (5, "x y"), (None, "a b c"), (None, "q r"), (None, None)], "doc_id long, text string")
    rows = sorted(((r.id, r["size"], r.component) for r in minhash.group_near_duplicates(docs).collect()), key=str)
    assert rows == sorted([(5, 2, 5), (5, 2, 5), (5, 1, 5), (None, 2, 5), (None, 1, None), (None, 0, None)], key=str)
    assert minhash.group_near_duplicates(docs.limit(0)).count() == 0


def test_linked_sets_are_found_in_any_tile():
    sets = [np.unique(np.array([RNG.randrange(12) for _ in range(8)])) for _ in range(60)]
    root = minhash.link_sets(np.concatenate(sets), np.array([len(s) for s in sets]), 80)
    assert root.tolist() == components([set(s.tolist()) for s in sets], 80)


@pytest.mark.parametrize("letters", ["ab", "abß", "aλ漢"])
def test_spelling_variants_match_brute_force(spark, letters):
    counts = {"".join(RNG.choices(letters, k=RNG.randint(1, 9))): RNG.choice([1, 1, 2, 9, 10, 100, 1000]) for _ in range(250)}
    counts |= {letters[0] * 3000: 40, letters[0] * 2999: 2}
    table = spark.createDataFrame([*counts.items(), (None, 3), ("", 3)], "word string, n long").repartition(4)
    near = {w: {x for i in range(len(w) + 1) for x in (w[:i] + w[i + 1 :], *(w[:i] + a + w[i + k :] for a in letters for k in (0, 1))) if x in counts and x != w} for w in counts}
    form = {w: min(x, key=lambda x: (-counts[x], x)) for w, x in near.items() if x}
    form = {w: f for w, f in form.items() if counts[f] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert {tuple(r) for r in spelling.group_variants(table).collect()} == want


def test_words_of_all_texts_are_counted(spark):
    texts = [None, "", "Été été ÉTÉ don't don T", "don\nDON9don_"]
    docs = spark.createDataFrame([(t, "w") for t in texts], "text string, word string")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {"Été": 1, "été": 1, "ÉtÉ": 1, "don": 5, "t": 2}
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).count() == 0


def expected_trie(conversations):
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in filter(None, members):
        children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(totals[c][0] for c in children[node]) or 1, own + sum(totals[c][1] for c in children[node]))
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return Counter(
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *totals[node], hashlib.sha256(ends(node).encode()).hexdigest())
        for node, m in members.items()
    )


def test_trie_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK_IDS", 3)
    conversations = {i: [(RNG.choice("ua"), RNG.choice(["", "x", "yé"])) for _ in range(RNG.choice([0, 1, 2, 3, 5, 9]))] for i in range(80)}
    conversations |= {100 + i: [("u", "same")] * (i % 2 * 17) for i in range(40)}
    table = spark.createDataFrame(list(conversations.items()), "conv_id long, turns array<struct<role string, text string>>").repartition(4)
    assert Counter(map(tuple, prefix_trie.build_trie(table).collect())) == expected_trie(conversations)
    assert prefix_trie.build_trie(table.limit(0)).count() == 0


def test_turns_are_ordered_with_missing_numbers_first(spark):
    rows = [(1, 2, "u", "c"), (1, None, None, "a"), (1, 0, "u", None), (1, 0, "a", "b"), (None, 0, "u", "lost")]
    turns = prefix_trie.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in turns] == [(1, [("", "a"), ("a", "b"), ("u", ""), ("u", "c")])]


def test_texts_of_one_group_have_one_set(spark):
    docs = spark.createDataFrame([(i, "same words every time") for i in range(50)], "doc_id long, text string")
    groups = minhash.group_near_duplicates(docs).agg(F.count("*").alias("n"), F.min("component"), F.max("component")).first()
    assert tuple(groups) == (50, 0, 0)


def test_fingerprint_groups_keep_rows_without_an_id(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b"), (None, "some other words here")], "doc_id long, text string")
    rows = simhash.group_near_duplicates(docs, 4, 4).collect()
    assert sorted((str(r.id), str(r.component)) for r in rows) == [("1", "1"), ("None", "1"), ("None", "None")]


def test_repeated_query_rows_each_get_all_neighbours(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), *[(i, [float(i), 1.0]) for i in range(1, 15)]]
    found = cover_tree.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == sorted([(i, 15 - i) for i in range(1, 11)] * 2)
