"""Text quality from weak rules.

Rules over a few statistics of a text vote good, bad or abstain. A label model estimates the
rules' accuracies by expectation-maximisation, and a text is kept by its posterior probability of
being good instead of having to pass every rule. Everything runs as DataFrame functions; only
the table of distinct vote patterns, at most three to the power of the number of rules, comes to
the driver.

Null and empty texts have no words and are not kept.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.label_model import ABSTAIN, NO, YES, LabelModel, fit_label_model
from tripwise.llm.text import text_of, words_of

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
SYMBOLS = "[#*$%&|<>]"
#: Function words of English, German, French and Spanish, as they stand inside sentences.
FUNCTION_WORDS = ("the of and to in is it that with for as "
                  "der die das und von mit zu ist nicht sich "
                  "le la les des et en une que pour dans "
                  "el los de que y por con una para las").split()
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals",
         "n_marks", "n_function_words"]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``STATS``.

    Words in repeated windows: windows of five words are hashed. Where a hash occurs twice, they
    are sorted with their places; those equal to a neighbour are repeated, and each covers its
    words up to the next one.
    """
    t = text_of(text)
    lines = F.filter(F.split(t, "\n", -1), lambda x: x.rlike("[^ \\x09-\\x0D]"))
    out = docs.withColumn("_w", words_of(t)).withColumn("n_words", F.size("_w").cast("long"))
    out = out.withColumn("_l", lines)
    out = out.withColumn("_h", F.when(F.col("n_words") > WINDOW, F.transform(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW),
        lambda i: F.xxhash64(*[F.get("_w", i + j) for j in range(WINDOW)]))))
    out = out.withColumn("_s", F.when(
        F.size(F.array_distinct("_h")) < F.size("_h"),
        F.array_sort(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    at = F.col("_s")
    repeated = F.filter(at, lambda x, k: (x["h"] == F.get(at, k - 1)["h"])
                        | (x["h"] == F.get(at, k + 1)["h"]))
    out = out.withColumn("_r", F.array_sort(F.transform(repeated, lambda x: x["i"])))
    covered = F.aggregate(
        "_r", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("end")),
        lambda a, i: F.struct((a["n"] + WINDOW - F.greatest(a["end"] - i, F.lit(0))).alias("n"),
                              (i + WINDOW).alias("end")), lambda a: a["n"])
    stats = {
        "word_chars": F.length(F.array_join("_w", "")),
        "n_symbols": F.regexp_count(t, F.lit(SYMBOLS)),
        "n_dup_lines": F.size("_l") - F.size(F.array_distinct("_l")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_capitals": F.regexp_count(t, F.lit("\\p{Lu}")),
        "n_marks": F.regexp_count(t, F.lit("[!?]{2}")),
        "n_function_words": F.size(F.array_intersect(
            "_w", F.array(*[F.lit(w) for w in dict.fromkeys(FUNCTION_WORDS)]))),
    }
    return out.select("*", *[c.cast("long").alias(n) for n, c in stats.items()]).drop(
        "_w", "_l", "_h", "_s", "_r")


def rule_votes() -> dict[str, Column]:
    """The rules. Each votes bad on one plain fault and else abstains; function words, as they
    stand in running text, also speak for a text."""
    words, chars = F.col("n_words"), F.greatest(F.col("word_chars"), F.lit(1))

    def fault(test: Column) -> Column:
        return F.when(test, NO).otherwise(ABSTAIN)

    return {
        "symbols": fault(F.col("n_symbols") * 20 > chars),
        "capitals": fault(F.col("n_capitals") * 3 > chars),
        "marks": fault(F.col("n_marks") * 10 > words),
        "function_words": F.when(F.col("n_function_words") >= 3, YES).otherwise(
            fault((F.col("n_function_words") == 0) & (words >= 30))),
        "repeated": fault(F.col("n_repeat_words") * 10 > words),
        "word_length": fault(~F.col("word_chars").between(words * 2, words * 14)),
    }


def fit_quality(stats: DataFrame) -> LabelModel:
    """The label model over all texts in ``stats``."""
    votes = rule_votes()
    rows = stats.groupBy(*[v.alias(n) for n, v in votes.items()]).count().collect()
    table = np.array([[r[n] for n in votes] for r in rows], int).reshape(-1, len(votes))
    return fit_label_model(table, np.array([r["count"] for r in rows], float))


def quality_probability(model: LabelModel) -> Column:
    """Posterior probability that a text is good, from the columns of ``text_statistics``."""
    odds = F.lit(model.bias)
    for vote, weights in zip(rule_votes().values(), model.weights):
        odds = odds + F.when(vote == YES, float(weights[YES])).when(
            vote == NO, float(weights[NO])).otherwise(float(weights[ABSTAIN]))
    return 1.0 / (1.0 + F.exp(-odds))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
