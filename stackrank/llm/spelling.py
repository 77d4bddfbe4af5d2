"""Spelling variants: rare words that differ by one character from a much more frequent word.

All words are kept in two tries, one read from the front and one from the back, whose nodes have numbers. A word without its
character i is the pair (node of what stands before i, node of what stands after it). Two words of equal length that differ in one
character share such a pair. A word with one character more than another shares one with a cut of the other: the pair (node before i,
node from i on), in which nothing is skipped. Joining on these integer pairs therefore finds exactly the words one replaced, inserted or
deleted character apart, and no text is compared. At most one word of each character of the alphabet can share a pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackrank.llm.components import materialise
from stackrank.llm.pieces import small_batches

#: Letters of the words: Latin with Western European accents.
LETTERS = "A-Za-zÀ-ÿ"
#: Different words that a worker counts before it hands them on, which bounds its memory. Spark adds up the counts before it moves them.
COUNTED_WORDS = 50_000
#: Nodes that one task may number.
TASK_NODES = 2**42


def count_words(docs: DataFrame, text: str = "text", letters: str = LETTERS) -> DataFrame:
    """(word, n): how often each run of letters occurs in all texts, with A-Z in lower case. Null texts have no words."""
    find = re.compile(f"[{letters}]+").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in small_batches(batches):
            for value in batch.column(0).to_pylist():
                counts.update(find((value or "").encode().lower().decode()))  # bytes have lower case for A-Z only
            if len(counts) > COUNTED_WORDS:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})

    return docs.select(F.col(f"`{text}`")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def number_nodes(words: DataFrame, bits: int) -> DataFrame:
    """(id, nodes) for words (id, word): the numbers of a trie's nodes on the word's path, from the root on.

    Nodes near the root have their characters as number, with `bits` for each: seven Latin letters fill a long. Words that share so many
    characters are numbered in one task, in order, so that each one takes over the deeper nodes that it shares with the word before it.
    """
    packed = 63 // bits

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, path = "", [0]
        new = -1 - TaskContext.get().partitionId() * TASK_NODES
        for batch in small_batches(batches):
            paths = []
            for word in batch.column("word").to_pylist():
                common = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
                path = path[: common + 1]
                for letter in word[common:]:
                    if len(path) <= packed:
                        path.append(path[-1] << bits | ord(letter))
                    else:
                        path.append(new)
                        new -= 1
                last = word
                paths.append(path)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(paths, pa.list_(pa.int64()))], ["id", "nodes"])

    dealt = words.repartition(F.substring("word", 1, packed)).sortWithinPartitions("word")
    return dealt.select("id", "word").mapInArrow(number, "id long, nodes array<long>")


def _best_near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, best) for words (id, word, n) that have near ones: their number, and (n, -id) of the most frequent."""
    widest = words.agg(F.max(F.array_max(F.transform(F.split("word", ""), lambda c: F.ascii(c))))).first()[0] or 1
    bits = widest.bit_length()
    forward = number_nodes(words, bits).withColumnRenamed("nodes", "before")
    backward = number_nodes(words.select("id", F.reverse("word").alias("word")), bits).withColumnRenamed("nodes", "after")
    both = words.join(forward, "id").join(backward, "id").select("word", "before", "after", F.struct("n", (-F.col("id")).alias("order")).alias("own"))
    letters = F.length("word")
    letter = lambda i: F.substring("word", i + 1, F.lit(1))
    # A letter that repeats the one before it leaves the same rest, which counts once as a shorter word.
    skipped = F.transform(F.sequence(F.lit(0), letters - 1), lambda i: F.struct(
        F.get("before", i).alias("p"), F.get("after", letters - 1 - i).alias("s"), F.lit(True).alias("skips"), ((i == 0) | (letter(i) != letter(i - 1))).alias("first")))
    whole = F.transform(F.sequence(F.lit(0), letters), lambda i: F.struct(
        F.get("before", i).alias("p"), F.get("after", letters - i).alias("s"), F.lit(False).alias("skips"), F.lit(False).alias("first")))
    places = both.select("own", F.inline(F.concat(skipped, whole)))
    met = (
        places.groupBy("p", "s")
        .agg(F.collect_list(F.when(F.col("skips"), F.struct("own", "first"))).alias("longer"), F.max(F.when(~F.col("skips"), F.col("own"))).alias("shorter"))
        .filter("size(longer) + if(shorter is null, 0, 1) > 1")
        .select(F.sort_array("longer", False).alias("longer"), "shorter")
    )
    other = lambda x: F.when(x["own"] == F.get("longer", F.lit(0))["own"], F.get("longer", F.lit(1))["own"]).otherwise(F.get("longer", F.lit(0))["own"])
    cut = lambda x: F.when(x["first"], F.col("shorter"))
    near = lambda x: F.struct(x["own"]["order"].alias("order"), (F.size("longer") - 1 + cut(x).isNotNull().cast("int")).alias("n_near"), F.greatest(other(x), cut(x)).alias("best"))
    firsts = F.filter("longer", lambda x: x["first"])
    of_shorter = F.when(F.col("shorter").isNotNull() & (F.size(firsts) > 0), F.array(F.struct(
        F.col("shorter.order").alias("order"), F.size(firsts).alias("n_near"), F.get(firsts, F.lit(0))["own"].alias("best"))))
    found = met.select(F.inline(F.concat(F.transform("longer", near), F.coalesce(of_shorter, F.array()))))
    return found.filter("n_near > 0").groupBy((-F.col("order")).alias("id")).agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of the table (word, n), which has each word once.

    Words are near if they differ by one replaced, inserted or deleted character; `n_near` counts the near words. The form of a word is its
    most frequent near word (of equal ones the first in code-point order), if that one is at least `times` as frequent; otherwise it is null.
    `root` follows the forms to the last one. Null and empty words and words without a count are left out; an empty table gives no rows.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    sorted_words = words.filter("word <> '' and n > 0").select("word", F.col("n").cast("long").alias("n")).orderBy("word")
    words = materialise(sorted_words.select(F.monotonically_increasing_id().alias("id"), "word", "n"))  # numbered in code-point order
    near = words.join(_best_near_words(words), "id", "left")
    is_form = F.col("best.n") >= times * F.col("n")
    forms = materialise(near.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.order")).alias("form"), F.when(is_form, F.col("best.n")).alias("form_n")))
    roots = materialise(forms.filter("form is not null").select("id", F.col("form").alias("root")))
    while True:  # every step doubles the distance; forms get more frequent on the way, so that none comes twice
        further = roots.join(roots.toDF("root", "next"), "root", "left")
        if further.filter("next is not null").isEmpty():
            break
        roots = materialise(further.select("id", F.coalesce("next", "root").alias("root")))
    texts = words.select("id", "word")
    return (
        forms.join(texts.toDF("form", "form_word"), "form", "left").join(roots, "id", "left").join(texts.toDF("root", "root_word"), "root", "left")
        .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
    )
