"""Quality rules for documents: a table of thresholds compiled into one Spark projection.

Every measure is a built-in column expression, so the rules run without user functions. Words
are the longest runs of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WINDOW = 8
"""Words in a window; a window found twice in a text counts as repeated."""

STOP_WORDS = (
    # English, French, Spanish and German function words
    *("the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "on", "are", "as", "with", "be", "at", "this", "from", "or", "an", "by"),
    *("le", "la", "les", "de", "des", "du", "et", "un", "une", "en", "est", "que", "qui", "dans", "pour", "sur", "avec", "il", "au"),
    *("el", "los", "las", "y", "del", "se", "por", "con", "para", "una", "su", "al", "lo", "como", "es", "no"),
    *("der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "ein", "eine", "nicht", "dem", "auf", "im", "für", "ist"),
)
STOP_WORD_LANGUAGES = ("en", "eng", "fr", "fra", "fre", "es", "spa", "de", "deu", "ger")
"""ISO 639 codes of the languages that the stop words cover."""


@dataclass(frozen=True)
class Rule:
    """A document passes when ``measure`` lies between ``least`` and ``most``; None leaves a side open.

    With ``languages``, documents known to be in another language pass.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    languages: tuple[str, ...] | None = None


RULES = (
    Rule("mean_word_length", "try_divide(counts.word_chars, counts.n_words)", 2, 16),
    Rule("symbols_per_word", "try_divide(counts.n_symbols, counts.n_words)", None, 0.25),
    Rule("stop_words_per_word", "try_divide(counts.n_stop_words, counts.n_words)", 0.04, None, STOP_WORD_LANGUAGES),
    Rule("repeated_lines", "try_divide(counts.n_dup_lines, counts.n_lines)", None, 0.5),
    Rule("shouted_words", "try_divide(counts.n_shouts, counts.n_words)", None, 0.3),
)
"""The default thresholds. Measures are SQL over the counts of :func:`with_counts`."""


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more, each word once."""

    def covered(pairs: Column) -> Column:
        def twin(pair: Column, i: Column) -> Column:
            before = (i > 0) & (F.get(pairs, i - 1)["hash"] == pair["hash"])
            return before | F.coalesce(F.get(pairs, i + 1)["hash"] == pair["hash"], F.lit(False))

        starts = F.sort_array(F.transform(F.filter(pairs, twin), lambda pair: pair["start"]))
        none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(
            starts,
            none,
            lambda so_far, start: F.struct(
                (so_far["words"] + start + WINDOW - F.greatest(start, so_far["end"])).alias("words"), (start + WINDOW).alias("end")
            ),
            lambda total: total["words"],
        )

    pairs = F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("hash"), i.alias("start"))))
    several = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(several, F.element_at(F.transform(F.array(pairs), covered), 1)).otherwise(0)


def _window_hash(start: Column) -> Column:
    return F.xxhash64(*(F.get("hashes", start + k) for k in range(WINDOW)))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct column ``counts`` with the counts that rules are written in.

    n_words, word_chars (code points in words), n_symbols (``#*$%&|<>``), n_lines (lines with a
    word), n_dup_lines (those equal to an earlier one), n_repeat_words (words in windows found
    twice or more, the first included), n_stop_words, n_shouts (words ending in
    ``!!``). All are zero for an empty or null text. Other columns stay as they are.
    """
    kept = [docs[f"`{name}`"] for name in docs.columns if name != "counts"]
    whole = F.coalesce(docs[f"`{text}`"], F.lit(""))
    inner = F.btrim(whole, F.lit(WHITE_SPACE))
    rows = docs.select(
        F.struct(*kept).alias("row"),
        F.length(whole).alias("chars"),
        F.length(F.translate(whole, "#*$%&|<>", "")).alias("plain"),
        F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+")).alias("words"),
        F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("lines"),
    )
    hashed = rows.select("*", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW)).otherwise(F.array().cast("array<int>"))
    windowed = hashed.select("row", "chars", "plain", "words", "lines", F.transform(starts, _window_hash).alias("windows"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("chars") - F.col("plain"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("windows")),
        "n_stop_words": F.size(F.filter("words", lambda word: F.lower(word).isin(*STOP_WORDS))),
        "n_shouts": F.size(F.filter("words", lambda word: word.endswith("!!"))),
    }
    struct = F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))
    # generated, so that a later filter on a count is not rewritten into one on all that led to it
    return windowed.select("row", F.explode_outer(F.array(struct)).alias("counts")).select("row.*", "counts")


def with_verdict(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add ``counts``, ``base_failed`` and ``kept``, compiling the table of rules into one projection.

    The basic limits fail below 20 words, or with over 30 % of the words in repeated windows. A
    document is kept when it meets them and every rule; a measure that is null (division by
    zero) fails its rule. Columns of those three names are replaced, others kept. The language of a
    document is the code that ``lang`` begins with, as in ``en-GB``; it is unknown without that column.
    """
    counted = with_counts(docs.drop("base_failed", "kept"), text)
    words = F.col("counts.n_words")
    base_failed = (words < 20) | (100 * F.col("counts.n_repeat_words") > 30 * words)
    code = F.nullif(F.lower(F.regexp_extract(F.col(f"`{lang}`"), "^[A-Za-z]*", 0)), F.lit("")) if lang in counted.columns else None

    def test(rule: Rule, limit: str) -> Column:
        within = F.expr(f"{rule.measure} {limit}")
        return within if rule.languages is None or code is None else F.coalesce(~code.isin(*rule.languages), F.lit(False)) | within

    tests = [test(rule, f">= {rule.least}") for rule in rules if rule.least is not None]
    tests += [test(rule, f"<= {rule.most}") for rule in rules if rule.most is not None]
    passed = F.coalesce(reduce(Column.__and__, tests, F.lit(True)), F.lit(False))
    return counted.withColumns({"base_failed": base_failed, "kept": ~base_failed & passed})
