"""Quality filtering by weak supervision.

Each rule looks at one signal of a text and votes good or bad, or abstains.
How far a rule can be trusted is not set by hand: expectation-maximisation over
the whole corpus estimates how often each vote falls on good and on bad texts.
Rules earn trust by agreeing: the same junk usually shows in several signals, so
a bad vote that others back weighs much, and one that stands alone weighs little.
A text is kept when its votes make it more likely good than bad, so a single
odd signal doesn't reject it as an all-must-pass filter would.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.session import job_dir

# A repeat is a run of this many words that occurs again in the same text.
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# The estimate ends after so many rounds, or once no weight moves further than this.
ROUNDS = 20
SETTLED = 0.01
BAD, ABSTAIN, GOOD = 0, 1, 2
# Before the first estimate: log odds of a good text, and what each bad vote adds.
START_ODDS, START_BAD = 3.0, -5.0

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_letters"]


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def votes() -> dict[str, Column]:
    """The rules, by name, over the columns of :func:`text_signals`."""
    words, chars, lines = F.col("n_words"), F.col("word_chars"), F.col("n_lines")
    by_rule = {
        "length": _vote(words < MIN_WORDS, words >= 3 * MIN_WORDS),
        "word_length": _vote((chars < 2 * words) | (chars > 15 * words), chars.between(3 * words, 11 * words)),
        "symbols": _vote(10 * F.col("n_symbols") > words, 100 * F.col("n_symbols") <= words),
        "line_repeats": _vote(10 * F.col("n_dup_lines") > 3 * lines, (F.col("n_dup_lines") == 0) & (lines > 1)),
        "word_repeats": _vote(100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * words, 20 * F.col("n_repeat_words") <= words),
        "capitals": _vote(2 * F.col("n_upper") > chars, 10 * F.col("n_upper") <= chars),
        "marks": _vote(2 * F.col("n_marks") > words, 20 * F.col("n_marks") <= words),
        "letters": _vote(10 * F.col("n_letters") < 9 * chars, 20 * F.col("n_letters") >= 19 * chars),
    }
    # Without words, only the length says something.
    return {rule: vote if rule == "length" else F.when(words == 0, ABSTAIN).otherwise(vote) for rule, vote in by_rule.items()}


def _repeated_words(starts: Column) -> Column:
    """Words covered by the windows that start at the sorted places ``starts``."""
    step = lambda acc, at: F.struct(
        (acc["words"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("words"), at.alias("last")
    )
    none = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(starts, none, step, lambda acc: acc["words"])


def text_signals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count what the rules look at, over each whole text.

    Gives ``id`` and the columns of ``SIGNALS``. Words are runs of characters
    other than ASCII white space. A null text has no words; all counts are 0.
    """
    words = docs.select(
        F.col(id_col).alias("id"),
        F.filter(F.split(F.coalesce(text_col, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
        F.filter(
            F.split(F.coalesce(text_col, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ).alias("lines"),
    )
    n_windows = F.size("words") - (WINDOW - 1)
    windows = words.select(
        "id",
        F.size("words").alias("n_words"),
        F.array_join("words", "").alias("joined"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(
            n_windows > 0,
            F.transform(
                F.sequence(F.lit(0), n_windows - 1),
                lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]),
            ),
        )
        .otherwise(F.array().cast("array<bigint>"))
        .alias("windows"),
    )
    # Only texts with a repeated window pay for sorting their windows.
    ranked = windows.withColumn(
        "ranked",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ),
    )
    twice = lambda e, i: (e["hash"] == F.get("ranked", i - 1)["hash"]) | (e["hash"] == F.get("ranked", i + 1)["hash"])
    starts = F.sort_array(F.transform(F.filter("ranked", twice), lambda e: e["at"]))
    left_by = lambda pattern: F.char_length("joined") - F.char_length(F.regexp_replace("joined", pattern, ""))
    counts = {
        "n_words": F.col("n_words"),
        "word_chars": F.char_length("joined"),
        "n_symbols": left_by(r"[#*$%&|<>]+"),
        "n_dup_lines": F.col("n_dup_lines"),
        "n_repeat_words": F.when(F.col("ranked").isNull(), 0).otherwise(_repeated_words(starts)),
        "n_lines": F.col("n_lines"),
        "n_upper": left_by(r"\p{Lu}+"),
        "n_marks": left_by(r"[!?]+"),
        "n_letters": left_by(r"[\p{L}\p{M}\p{N}]+"),
    }
    return ranked.select("id", *[counts[name].cast("long").alias(name) for name in SIGNALS])


def fit_rules(voted: DataFrame, rounds: int = ROUNDS) -> tuple[float, dict[str, tuple[float, float, float]]]:
    """Estimate the rules' accuracies from the votes on all texts.

    Returns the log odds of a good text before any vote, and for each rule what
    a bad vote, an abstention (nothing) and a good vote add to them. Votes are
    first added up by pattern, of which there are at most 3 to the number of
    rules. Without texts, the starting values hold.
    """
    rules = list(votes())
    odds, weights = START_ODDS, dict.fromkeys(rules, (START_BAD, 0.0, 0.0))
    patterns = voted.groupBy(*rules).agg(F.count("*").alias("texts")).coalesce(1).cache()
    for _ in range(rounds):
        judged = patterns.withColumn("good", F.col("texts") * quality_probability(odds, weights))
        sums = [F.sum("texts").alias("all"), F.sum("good").alias("good")]
        for r in rules:
            for v in (BAD, GOOD):
                sums.append(F.sum(F.when(F.col(r) == v, F.col("texts")).otherwise(0)).alias(f"{r}_{v}"))
                sums.append(F.sum(F.when(F.col(r) == v, F.col("good")).otherwise(0)).alias(f"{r}_{v}_good"))
        row = judged.agg(*sums).first()
        if not row["all"]:
            break
        n_good, n_bad = row["good"], row["all"] - row["good"]

        def weight(rule: str, vote: int, row=row, n_good=n_good, n_bad=n_bad) -> float:
            """Log ratio of the vote's share of the good texts to that of the bad ones."""
            on_good = row[f"{rule}_{vote}_good"]
            on_bad = row[f"{rule}_{vote}"] - on_good
            return math.log((on_good + 1) / (n_good + 3)) - math.log((on_bad + 1) / (n_bad + 3))

        odds = math.log((n_good + 1) / (n_bad + 1))
        # A rule may turn out useless, but not speak for the other side.
        before, weights = weights, {r: (min(weight(r, BAD), 0.0), 0.0, max(weight(r, GOOD), 0.0)) for r in rules}
        if all(abs(a - b) < SETTLED for r in rules for a, b in zip(before[r], weights[r], strict=True)):
            break
    patterns.unpersist()
    return odds, weights


def quality_probability(odds: float, weights: dict[str, tuple[float, float, float]]) -> Column:
    """Posterior probability that a text is good, from its vote columns."""
    total = F.lit(float(odds))
    for rule, by_vote in weights.items():
        total = total + F.get(F.array(*[F.lit(w) for w in by_vote]), F.col(rule))
    return 1 / (1 + F.exp(-total))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Signals, votes and ``quality`` (the posterior) of each document, as ``id``.

    The signals are written to the shared folder once, since both the estimate
    and the result need them. On texts without words, only the length votes.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "quality-signals")
    signals = text_signals(docs, id_col, text_col)
    signals.write.parquet(path)
    voted = spark.read.schema(signals.schema).parquet(path).withColumns(votes())
    return voted.withColumn("quality", quality_probability(*fit_rules(voted)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the voting rules keep, with the counts behind it.

    Texts under ten words, or with over a fifth of their words in repeated
    windows, are always dropped.
    """
    judged = judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return judged.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )
