"""Text quality by word statistics: fixed limits, then outliers of each language and source.

The minimum covariance determinant method estimates what is usual from the most
central part of the texts, so junk can't widen its own limits: distances under
the present estimate pick the central part, and that part gives the next
estimate. Everything runs as column expressions and grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import staged

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
WORD_CHARACTER = "[^\\x20\\x09-\\x0D]"
NOT_SYMBOLS = "[^#*$%&|<>]+"
WINDOW_WORDS = 3
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

CENTRAL_SHARE = 0.75
ROUNDS = 3
PRIOR_ROWS = 50.0
# Middle squared distance of normally distributed texts, for four measures.
NORMAL_MEDIAN = 3.357
# Per measure, a difference of this size is never unusual by itself.
LEAST_SPREAD = (0.1, 0.5, 0.5, 0.6)


def _named(value: Column, use) -> Column:
    """``use(value)`` with the value computed once: transforming a one-element array gives it a name."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found at least twice in the text."""
    hashes = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    windows = F.slice(hashes, F.lit(1), F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)))

    def repeats(placed: Column) -> Column:
        """Places of the windows whose hash stands beside an equal one in sorted order."""
        same = lambda a, b: F.coalesce(F.get(placed, a)["hash"] == F.get(placed, b)["hash"], F.lit(False))
        return F.sort_array(F.transform(F.filter(placed, lambda w, i: same(i, i - 1) | same(i, i + 1)), lambda w: w["at"]))

    def covered(starts: Column) -> Column:
        """Each repeated window covers its words up to the next one."""
        steps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _named(placed, lambda p: _named(repeats(p), covered))).otherwise(F.lit(0).cast("long"))

    return _named(windows, count)


def text_statistics(docs: DataFrame, id_col: str, text_col: str, keep: list[str]) -> DataFrame:
    """``id_col``, the ``keep`` columns and the five ``STATISTICS`` of each whole text; a null text counts as empty."""
    texts = docs.select(id_col, *keep, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    lines = F.filter(F.split("_text", "\n", -1), lambda line: line.rlike(WORD_CHARACTER))
    split = texts.select(id_col, *keep, "_text", F.array_remove(F.split("_text", WHITE_SPACE), "").alias("_words"), lines.alias("_lines"))
    return split.select(
        id_col,
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).alias("n_repeat_words"),
    )


def _measures() -> list[Column]:
    """Transformed statistics whose usual spread doesn't depend on a text's length."""
    words = F.col("n_words") + 100.0
    return [
        4.0 * F.log((F.col("word_chars") + 500.0) / words),
        F.log1p(100.0 * F.col("n_symbols") / words),
        F.log1p(100.0 * F.col("n_dup_lines") / words),
        F.log1p(100.0 * F.col("n_repeat_words") / words),
    ]


def _moments(rows: DataFrame, group: list[str], size: int) -> DataFrame:
    """Per group the mean (m0, m1, ...) and the lower triangle of the covariance (c00, c10, c11, ...).

    Each group counts ``PRIOR_ROWS`` texts of the whole table besides its own,
    so that small groups get sensible estimates without a rule of their own.
    """
    x = [F.col("x")[i] for i in range(size)]
    sums = {"n": F.count(F.lit(1)).cast("double")} | {f"s{i}": F.sum(x[i]) for i in range(size)}
    sums |= {f"q{i}{j}": F.sum(x[i] * x[j]) for i in range(size) for j in range(i + 1)}
    grouped = rows.groupBy(*group).agg(*(v.alias(k) for k, v in sums.items()))
    whole = grouped.agg(*(F.sum(k).alias(f"all_{k}") for k in sums))
    mean = lambda k: (F.col(k) + PRIOR_ROWS * F.col(f"all_{k}") / F.col("all_n")) / (F.col("n") + PRIOR_ROWS)
    means = grouped.join(F.broadcast(whole)).select(*group, *(mean(k).alias(k) for k in sums if k != "n"))
    spread = lambda i, j: F.col(f"q{i}{j}") - F.col(f"s{i}") * F.col(f"s{j}") + F.lit(LEAST_SPREAD[i] ** 2 if i == j else 0.0)
    return means.select(*group, *(F.col(f"s{i}").alias(f"m{i}") for i in range(size)), *(spread(i, j).alias(f"c{i}{j}") for i in range(size) for j in range(i + 1)))


def _with_factor(estimates: DataFrame, size: int) -> DataFrame:
    """Replace the covariance by its Cholesky factor (l00, l10, l11, ...)."""
    for i in range(size):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest -= F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            estimates = estimates.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l{j}{j}"))
    return estimates.drop(*(f"c{i}{j}" for i in range(size) for j in range(i + 1)))


def _with_distance(rows: DataFrame, estimates: DataFrame, group: list[str], size: int) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance from their group's mean."""
    joined, total = rows.join(_with_factor(estimates, size), group), F.lit(0.0)
    for i in range(size):
        rest = F.col("x")[i] - F.col(f"m{i}")
        for k in range(i):
            rest -= F.col(f"l{i}{k}") * F.col(f"z{k}")
        joined = joined.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
        total += F.col(f"z{i}") * F.col(f"z{i}")
    return joined.withColumn("distance", total).select(*rows.columns, "distance")


def quality_verdicts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source"), min_words: int = 50, max_repeat_percent: int = 50, max_distance: float = 30.0
) -> DataFrame:
    """One row per document: ``id_col``, the ``STATISTICS``, ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules with fewer than ``min_words`` words, or with
    more than ``max_repeat_percent`` of its words in repeated three-word
    windows. The other texts are measured against their language and source
    and kept up to the squared Mahalanobis distance ``max_distance``, on a
    scale where the middle text is as far out as in a normal distribution.
    Nulls in ``group_cols`` form groups of their own; a null text has no words
    and fails. ``distance`` is null for texts that fail the base rules. Each
    row is judged by itself, also where ids are null or repeat.
    """
    group = [f"_group{i}" for i in range(len(group_cols))]
    named = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text_in"), *(F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(g) for c, g in zip(group_cols, group)))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measures = _measures()
    size = len(measures)
    measured = staged(text_statistics(named, "_id", "_text_in", group).withColumns({"base_failed": failed, "x": F.array(*measures)}), "text-statistics")

    rows = measured.filter("not base_failed")
    # Start from medians, which a minority of junk can't move far, and the least spread.
    medians = rows.groupBy(*group).agg(*(F.percentile_approx(F.col("x")[i], 0.5).alias(f"m{i}") for i in range(size)))
    # What is known of each group is stored before it joins the texts: Spark then sees its size, and a group with many texts isn't dealt to one task.
    estimates = staged(medians.select("*", *(F.lit(LEAST_SPREAD[i] ** 2 if i == j else 0.0).alias(f"c{i}{j}") for i in range(size) for j in range(i + 1))), "estimates")
    for _ in range(ROUNDS):
        distant = _with_distance(rows, estimates, group, size)
        limits = staged(distant.groupBy(*group).agg(F.percentile_approx("distance", CENTRAL_SHARE, 1000).alias("limit")), "limits")
        estimates = staged(_moments(distant.join(limits, group).filter("distance <= limit"), group, size), "estimates")
    distant = _with_distance(rows, estimates, group, size)
    scale = staged(distant.groupBy(*group).agg(F.greatest(F.percentile_approx("distance", 0.5, 1000) / NORMAL_MEDIAN, F.lit(1.0)).alias("scale")), "scales")
    judged = distant.join(scale, group).withColumn("distance", F.col("distance") / F.col("scale"))
    verdicts = judged.unionByName(measured.filter("base_failed"), allowMissingColumns=True)
    return verdicts.select(F.col("_id").alias(id_col), *STATISTICS, "base_failed", "distance", F.coalesce(F.col("distance") <= max_distance, F.lit(False)).alias("kept"))
