"""Quality rules of documents: one table of thresholds, compiled into one Spark projection.

Every measure is a ratio or count of words, symbols, stop words or lines. A document is kept if all measures lie
within the limits of the table. No Python runs on the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = r"[\x20\x09-\x0D]+"
#: More places than a text can have words, as a string holds less than 2^31 bytes.
PLACES = 2**30
SYMBOLS = r"[#*$%&|<>]"
#: Languages of the stop words. Texts that are marked as another language need none of them.
LANGUAGES = ("en", "fr", "de", "es")
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the be to of and that have with in is for on "
    "le la les de des et en un une que pour dans "
    "der die das und zu ist den von mit ein nicht "
    "el los las y por con una del se no"
).split()


class Rule(NamedTuple):
    """Least and greatest value that a kept document may have; None is no limit."""

    measure: str
    least: float | None
    greatest: float | None


#: The first two rules are the base: enough words, and not mostly repeated passages.
BASE_RULES = (Rule("n_words", 50, None), Rule("repeated_word_share", None, 0.5))
RULES = (
    *BASE_RULES,
    Rule("mean_word_chars", 3, 10),
    Rule("symbols_per_word", None, 0.1),
    Rule("letters_per_char", 0.7, None),
    Rule("n_stop_words", 2, None),
    Rule("duplicate_line_share", None, 0.5),
    Rule("ellipsis_line_share", None, 0.3),
)


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


#: How each measure follows from the counts of `count_features`.
MEASURES = {
    "n_words": F.col,
    "n_stop_words": F.col,
    "repeated_word_share": lambda _: _ratio("n_repeat_words", "n_words"),
    "mean_word_chars": lambda _: _ratio("word_chars", "n_words"),
    "symbols_per_word": lambda _: _ratio("n_symbols", "n_words"),
    "letters_per_char": lambda _: _ratio("n_letters", "word_chars"),
    "duplicate_line_share": lambda _: _ratio("n_dup_lines", "n_lines"),
    "ellipsis_line_share": lambda _: _ratio("n_ellipsis_lines", "n_lines"),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_letters", "n_ellipsis_lines")


def _failed(rules: Sequence[Rule]) -> Column:
    """True if a measure lies outside its limits."""
    checks = [F.lit(False)]
    for measure, least, greatest in rules:
        value = MEASURES[measure](measure)
        checks += [value < least] * (least is not None) + [value > greatest] * (greatest is not None)
    failed = checks[0]
    for check in checks[1:]:
        failed = failed | check
    return failed


def count_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns `doc` (the whole row as a struct) and COUNTS for every row of `docs`.

    A null text counts as empty. `n_repeat_words` are the words inside three-word windows that occur twice or
    more in the text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, WHITESPACE), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), whole.alias("text"), words.alias("words"), lines.alias("lines"))
    # A window's hash and its place share one number, so that sorting plain numbers brings equal windows together.
    number = lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).bitwiseAND(F.lit(-PLACES)).bitwiseOR(i.cast("long"))
    hashed = F.slice(F.transform("words", number), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))
    rows = rows.select("*", F.sort_array(hashed).alias("hashed"))
    near = lambda a, b: F.when(F.shiftrightunsigned(a.bitwiseXOR(b), PLACES.bit_length() - 1) == 0, F.array(a, b))
    following = F.slice("hashed", F.lit(2), F.size("hashed"))
    alike = F.array_distinct(F.flatten(F.array_compact(F.zip_with("hashed", following, near))))
    # The few windows with like hashes are compared word by word.
    window = lambda i: F.struct(F.array(*[F.get("words", i + k) for k in range(3)]).alias("w"), i.alias("i"))
    windows = F.sort_array(F.transform(alike, lambda x: window(x.bitwiseAND(F.lit(PLACES - 1)).cast("int"))))
    rows = rows.select("doc", "text", "words", "lines", windows.alias("windows"))
    same = lambda x, k: F.coalesce(x.w == F.get("windows", k).w, F.lit(False))
    repeated = F.filter("windows", lambda x, k: same(x, k - 1) | same(x, k + 1))
    inside = F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x.i, x.i + 1, x.i + 2))))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.char_length("text") - F.char_length(F.regexp_replace("text", SYMBOLS, "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(inside),
        "n_stop_words": F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))),
        "n_letters": F.char_length("text") - F.char_length(F.regexp_replace("text", r"\p{L}+", "")),
        "n_ellipsis_lines": F.size(F.filter("lines", lambda line: line.rlike(r"(\.\.\.|…)\s*$"))),
    }
    return rows.select("doc", *[counts[c].cast("long").alias(c) for c in COUNTS])


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", lang: str = "lang") -> DataFrame:
    """`doc` (the whole row as a struct), COUNTS, `base_failed` and `kept` for every row of `docs`.

    Null and empty texts have no words, so the base rejects them. Rows that are equal get equal verdicts. Stop words are
    required where column `lang` names one of LANGUAGES, is null or is missing.
    """
    base = _failed(BASE_RULES)
    failed = _failed([r for r in rules if r.measure != "n_stop_words"])
    listed = F.lit(True)
    if lang in docs.columns:
        listed = F.coalesce(F.lower(F.split(F.col("doc")[lang], "[-_]")[0]).isin(*LANGUAGES), F.lit(True))
    failed = failed | (listed & _failed([r for r in rules if r.measure == "n_stop_words"]))
    return count_features(docs, text).select("doc", *COUNTS, base.alias("base_failed"), (~base & ~failed).alias("kept"))


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows of `docs` that pass all rules, with their own columns."""
    # A filter would be pushed below the projections that count, and count everything again for each rule.
    return judge_quality(docs, rules, text).select(F.explode(F.when(F.col("kept"), F.array("doc"))).alias("doc")).select("doc.*")
