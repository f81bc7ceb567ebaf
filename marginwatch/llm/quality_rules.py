"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

Every rule rejects a document when one of its rates exceeds a cutoff. Cutoffs are chosen per
language on labelled documents. One half of them proposes a series of settings for all rules
together, from mild to strict. The other half tries the settings in that order: one holds if an
exact binomial test shows that its rules together reject at most ``max_rejected`` of the good
documents. The first that fails ends the series, so no correction is needed within a language;
across languages the error level is divided by their number. With probability ``1 - error`` all
languages keep their promise at once. Where the labels can't prove any setting, only the base
rules reject.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginwatch.llm.common import BLANKS, as_doc, stored

SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclaims"]
#: The cutoffs that are tried for each rate, mildest first.
CUTOFFS = [2.0, 1.5, 1.0, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05, 0.02]
#: Good documents that a rule may reject in each setting, as a share of what all rules may reject together.
ALLOWED = [0.0, 0.05, 0.1, 0.2, 0.4, 0.7, 1.0]
#: Words below which a document is always rejected, and the share of repeated words above which it is.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def measure_text(text: str | None) -> tuple[int, ...]:
    """The values named in ``MEASURES`` for one text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        found = Counter(windows)
        again = np.fromiter((found[w] > 1 for w in windows), bool, len(windows))
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift : shift + len(again)] |= again
        repeated = int(covered.sum())
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(data) - len(data.translate(None, _CAPITALS)),
        data.count(b"!"),
    )


def measures(text: Column) -> Column:
    """Struct of all ``MEASURES`` of a text."""

    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure_text(t) for t in texts], columns=MEASURES, dtype="int64")

    # Otherwise the optimizer copies the call into every expression that uses a measure, each with its own workers.
    return of.asNondeterministic()(text)


def rates() -> dict[str, Column]:
    """The rate that each rule looks at, from the struct ``measures``."""
    per_word = F.greatest(F.col("measures.n_words"), F.lit(1))
    return {
        "symbols": F.col("measures.n_symbols") / per_word,
        "capitals": F.col("measures.n_capitals") / F.greatest(F.col("measures.word_chars"), F.lit(1)),
        "exclaims": F.col("measures.n_exclaims") / per_word,
        "dup_lines": F.col("measures.n_dup_lines") / per_word,
        "repeats": F.col("measures.n_repeat_words") / per_word,
    }


def binomial_tail(k: np.ndarray, n: int, p: float) -> np.ndarray:
    """P(at most k of n), exact up to rounding."""
    if n == 0:
        return np.ones(len(k))
    steps = np.log(np.arange(n, 0, -1)) - np.log(np.arange(1, n + 1)) + np.log(p / (1 - p))
    logs = n * np.log1p(-p) + np.concatenate([[0.0], np.cumsum(steps)])
    return np.minimum(np.cumsum(np.exp(logs)), 1.0)[k]


def propose(good: np.ndarray, bad: np.ndarray, max_rejected: float) -> list[float]:
    """A rule's cutoff in each setting, infinite where it has no use.

    ``good`` and ``bad`` count labelled documents by how many of ``CUTOFFS`` their rate exceeds. Of
    the cutoffs that reject no more good documents than the setting allows it is the mildest that
    rejects at least 95 % of the bad documents that the strictest rejects.
    """
    # A rate above the mildest cutoff exceeds all of them, so the counts run from the far end.
    rejected = [x[:0:-1].cumsum() for x in (good, bad)]
    series = []
    for share in ALLOWED:
        n = int((rejected[0] <= share * max_rejected * good.sum()).sum())
        useful = n > 0 and rejected[1][n - 1] > 0
        series.append(CUTOFFS[int(np.argmax(rejected[1][:n] >= 0.95 * rejected[1][n - 1]))] if useful else math.inf)
    return series


def choose_setting(good: np.ndarray, bad: np.ndarray, max_rejected: float, error: float) -> int | None:
    """A proven setting, or None. ``good`` and ``bad`` count labelled documents by how many settings,
    the strictest ones, reject them. Of the proven settings it is the mildest that rejects at least
    95 % of the bad documents that the strictest rejects."""
    rejected = [x[:0:-1].cumsum() for x in (good, bad)]
    proven = binomial_tail(rejected[0], int(good.sum()), max_rejected) <= error
    n = len(proven) if proven.all() else int(np.argmin(proven))
    if n == 0 or rejected[1][:n].max() == 0:
        return None
    return int(np.argmax(rejected[1][:n] >= 0.95 * rejected[1][n - 1]))


def fit_cutoffs(measured: DataFrame, labels: DataFrame, max_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """Cutoffs per language: ``stratum`` and ``cutoffs``, a map from rule to cutoff.

    ``measured`` has ``doc_id``, ``lang`` and ``measures``; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad). Null labels are left out; a document labelled twice counts once,
    as bad if the labels differ. Only counts per language, rule and cutoff leave the tasks.
    """
    label = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = stored(
        measured.select("doc_id", stratum().alias("stratum"), "measures")
        .join(label, "doc_id")
        .select("stratum", "quality", (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("proposes"), *[r.alias(k) for k, r in rates().items()]),
        "labelled-rates",
    )
    sides = [F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")]
    exceeded = [F.struct(F.lit(r).alias("rule"), sum((F.col(r) > c).cast("int") for c in CUTOFFS).alias("n")) for r in rates()]
    counts = labelled.where("proposes").select("stratum", "quality", F.explode(F.array(*exceeded)).alias("rate"))

    def series(rows: pd.DataFrame) -> pd.DataFrame:
        by_n = rows.set_index("n").reindex(range(len(CUTOFFS) + 1), fill_value=0)
        cutoffs = propose(by_n["good"].to_numpy(), by_n["bad"].to_numpy(), max_rejected)
        return pd.DataFrame({"stratum": rows["stratum"].iloc[:1], "rule": rows["rule"].iloc[:1], "series": [cutoffs]})

    proposed = (
        counts.groupBy("stratum", "rate.rule", "rate.n").agg(*sides)
        .groupBy("stratum", "rule").applyInPandas(series, "stratum string, rule string, series array<double>")
        .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "series"))).alias("series"))
    )
    # Settings grow stricter, so those that reject a document are the last ones of the series.
    rejecting = [F.size(F.filter(F.col("series")[r], F.col(r).__gt__)) for r in rates()]
    tried = labelled.where("NOT proposes").join(proposed, "stratum").groupBy("stratum", F.greatest(*rejecting).alias("n")).agg(*sides)
    strata = tried.agg(F.greatest(F.count_distinct("stratum"), F.lit(1)).alias("strata"))  # one row

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        by_n = rows.set_index("n").reindex(range(len(ALLOWED) + 1), fill_value=0)
        level = error / int(rows["strata"].iloc[0])
        setting = choose_setting(by_n["good"].to_numpy(), by_n["bad"].to_numpy(), max_rejected, level)
        return pd.DataFrame({"stratum": rows["stratum"].iloc[:1], "setting": [-1 if setting is None else setting]})

    chosen = tried.crossJoin(F.broadcast(strata)).groupBy("stratum").applyInPandas(choose, "stratum string, setting int")
    cutoffs = F.transform_values("series", lambda _, cutoff: cutoff[F.col("setting")])
    return chosen.where("setting >= 0").join(proposed, "stratum").select("stratum", cutoffs.alias("cutoffs"))


def stratum() -> Column:
    return F.coalesce(F.col("lang"), F.lit(""))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to ``measured``.

    The base rules reject texts of fewer than 50 words and those in which over half of the words
    lie in repeated three-word windows. A document of a language without cutoffs is judged by the
    base rules alone.
    """
    n_words, n_repeat = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    base = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    exceeded = [F.coalesce(rate > F.col("cutoffs")[rule], F.lit(False)) for rule, rate in rates().items()]
    # A language has cutoffs only if it has over a hundred good labels, which bounds this table.
    judged = measured.withColumn("stratum", stratum()).join(F.broadcast(cutoffs), "stratum", "left")
    return judged.select(
        *[measured[c] for c in measured.columns],
        base.alias("base_failed"),
        (~base & ~F.greatest(*exceeded)).alias("kept"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, max_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their columns unchanged.

    A null, empty or blank text has no words and is rejected. Repeated rows are judged alike. An
    empty table gives an empty result, and with no labels only the base rules apply.
    """
    text = measures(F.col("text")).alias("measures")
    cutoffs = fit_cutoffs(docs.select("doc_id", "lang", text), labels, max_rejected, error)
    # The language stays beside the document, where no other column can take its name.
    return judge(docs.select(as_doc(docs), "lang", text), cutoffs).where("kept").select("doc.*")
