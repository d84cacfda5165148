"""Text quality from many weak rules.

A filter that drops a text when any rule fails loses good texts to the
weakest rule.  Here every rule votes good or bad, or abstains, and the votes
are weighed: expectation-maximisation over all texts estimates how often each
rule votes which way on good and on bad texts, and the resulting probability
of being good decides.  The texts are reduced to counts per combination of
votes first (at most 3 to the number of rules), so an iteration is one small
aggregate whatever the size of the corpus.

Everything is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.llm.shared import saved

REPEAT_WINDOW = 8
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

ITERATIONS = 25
# Belief before any text is seen: one text in ten is bad; a rule calls one good
# text in 200 bad, and three bad texts in ten, as each rule knows only one kind
# of fault.  It weighs as much as a twentieth of the corpus.
PRIOR_WEIGHT = 0.05
PRIOR_BAD = 0.1
PRIOR_BAD_VOTE = {"good": 0.005, "bad": 0.3}
MIN_PROBABILITY = 0.5


@dataclass(frozen=True)
class Rule:
    """Votes bad where `bad` holds, else good where `good` holds, else not at all."""
    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return F.expr(f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END").cast("int")


RULES = [
    Rule("length", "n_words >= 50", "n_words < 20"),
    Rule("word_length", "word_chars BETWEEN 3 * n_words AND 8 * n_words", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("symbols", "50 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    Rule("symbol_share", "100 * n_symbols <= word_chars", "20 * n_symbols > word_chars"),
    Rule("repeated_lines", "20 * n_dup_lines <= n_lines", "2 * n_dup_lines > n_lines"),
    Rule("repeated_words", "20 * n_repeat_words <= n_words", "100 * n_repeat_words > 30 * n_words"),
    # Different words grow about as the root of all words, so the ratio to that root suits any length.
    Rule("variety", "n_distinct * n_distinct >= 14 * n_words", "n_distinct * n_distinct < 9 * n_words"),
    Rule("capitals", "10 * n_capitals <= word_chars", "10 * n_capitals > 3 * word_chars"),
    Rule("shouting", "20 * n_shouts <= n_words", "10 * n_shouts > 2 * n_words"),
]


def text_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What the rules read, one row per text with its id.

    n_words, word_chars (code points in words), n_symbols, n_lines and
    n_dup_lines (lines with a word, and those equal to an earlier one),
    n_repeat_words (words inside an eight-word window that occurs at least
    twice), n_distinct (different words), n_capitals (A-Z) and n_shouts
    (exclamation and question marks).  A NULL text counts as empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def number_of(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    # Each step names what the next one uses more than once, so that it is computed once.
    steps = docs.select(F.col(id_column).alias("id"),
                        F.array_remove(F.split(text, SPACE), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
                        *[number_of(p).alias(n) for n, p in (("n_symbols", SYMBOLS), ("n_capitals", "[A-Z]+"),
                                                             ("n_shouts", "[!?]+"))])
    steps = steps.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))

    # Hashes of eight words from those of four, and these from those of two.  A text in
    # which no four words come twice needs no look at eight.
    nothing = F.array().cast("array<long>")

    def repeats_in(name: str) -> Column:
        return F.size(F.array_distinct(name)) < F.size(name)

    def doubled(name: str, step: int) -> Column:
        n = F.size(name) - step
        return F.when((n > 0) & (repeats_in(name) if step == 4 else F.lit(True)), F.zip_with(
            F.slice(name, F.lit(1), n), F.slice(name, F.lit(step + 1), n), lambda a, b: F.xxhash64(a, b))).otherwise(nothing)

    steps = (steps.withColumn("twos", doubled("hashes", 1)).withColumn("fours", doubled("twos", 2))
             .withColumn("windows", doubled("fours", 4)))

    def same(x: Column, y: Column) -> Column:
        return F.coalesce((x["hash"] == y["hash"]) & (F.slice("words", x["place"] + 1, REPEAT_WINDOW)
                                                      == F.slice("words", y["place"] + 1, REPEAT_WINDOW)), F.lit(False))

    # Only a text with two equal hashes is looked at more closely.  Sorting its windows
    # by hash and place brings equal ones together; those are then compared word by word.
    keyed = F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.cast("int").alias("place")))
    steps = steps.withColumn("keys", F.when(repeats_in("windows"), F.sort_array(keyed)).otherwise(F.slice(keyed, 1, 0)))
    steps = steps.withColumn("repeats", F.sort_array(F.transform(F.filter(
        "keys", lambda x, i: same(x, F.get("keys", i + 1)) | same(x, F.get("keys", i - 1))), lambda x: x["place"])))
    covered = F.aggregate(F.transform("repeats", lambda x, i: F.least(
        F.lit(REPEAT_WINDOW), F.coalesce(F.get("repeats", i + 1) - x, F.lit(REPEAT_WINDOW)))), F.lit(0), lambda a, x: a + x)
    counts = {"n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")), "n_symbols": F.col("n_symbols"),
              "n_lines": F.size("lines"), "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
              "n_repeat_words": covered, "n_distinct": F.size(F.array_distinct("hashes")), "n_capitals": F.col("n_capitals"), "n_shouts": F.col("n_shouts")}
    return steps.select(F.col("id").alias(id_column), *[c.cast("long").alias(n) for n, c in counts.items()])


def _log_odds(rates: dict, vote: Column, rule: str) -> Column:
    """What one vote adds to the logarithm of the odds of being bad."""
    bad, good = rates["bad", rule], rates["good", rule]
    return (F.when(vote == -1, F.lit(math.log(bad / good)))
            .when(vote == 1, F.lit(math.log((1 - bad) / (1 - good)))).otherwise(F.lit(0.0)))


def bad_probability(rates: dict) -> Column:
    """Probability of being bad, given the votes in the columns named like the rules."""
    odds = reduce(add, [_log_odds(rates, F.col(r.name), r.name) for r in RULES], F.lit(math.log(rates["bad"] / (1 - rates["bad"]))))
    return 1 / (1 + F.exp(-odds))


def learn_rates(patterns: DataFrame) -> dict:
    """Share of bad texts and the rates of bad votes by class, from the number `n` of texts per combination of votes."""
    rates = {"bad": PRIOR_BAD} | {(c, r.name): p for c, p in PRIOR_BAD_VOTE.items() for r in RULES}
    total = patterns.agg(F.sum("n")).first()[0] or 0
    for _ in range(ITERATIONS if total else 0):
        weighed = patterns.withColumn("bad", bad_probability(rates) * F.col("n")).withColumn("good", F.col("n") - F.col("bad"))
        sums = weighed.agg(F.sum("bad").alias("all"), *[
            F.sum(F.when(F.col(r.name).isin(*votes), F.col(c))).alias(f"{c} {r.name} {kind}")
            for c in PRIOR_BAD_VOTE for r in RULES for kind, votes in (("bad", [-1]), ("any", [-1, 1]))]).first()
        prior = PRIOR_WEIGHT * total
        rates = {"bad": (sums["all"] + prior * PRIOR_BAD) / (total + prior)} | {
            (c, r.name): ((sums[f"{c} {r.name} bad"] or 0) + prior * p) / ((sums[f"{c} {r.name} any"] or 0) + prior)
            for c, p in PRIOR_BAD_VOTE.items() for r in RULES}
    return rates


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Verdict on every text.

    Returns one row per row of `docs`: id, the counts of `text_counts`,
    base_failed, probability (of being good) and kept.  base_failed holds for
    texts under 20 words and for those with more than 30 % of their words in
    repeated eight-word windows; they are never kept.  The rates are learned
    from all rows.  A NULL or empty text fails; repeated rows are judged alike;
    an empty table gives no rows; other columns are ignored.
    """
    counted = saved(text_counts(docs, id_column, text_column))
    voted = counted.withColumns({r.name: r.vote() for r in RULES})
    patterns = saved(voted.groupBy(*[r.name for r in RULES]).agg(F.count("*").alias("n")).coalesce(1))
    failed = F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")
    return (voted.withColumn("base_failed", failed)
            .withColumn("probability", 1 - bad_probability(learn_rates(patterns)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= MIN_PROBABILITY))
            .select(*counted.columns, "base_failed", "probability", "kept"))
