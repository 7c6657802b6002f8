"""Quality rules: multivariate outliers among text statistics, robustly estimated per language and source.

Five statistics are counted for every text.  Two plain rules reject texts that
are too short or mostly repeat themselves.  The others are judged by how far
their statistics lie from what is usual for their language and source: the
minimum covariance determinant method finds the centre and spread of the most
concentrated three quarters of each group, so that junk in the group does not
pass for normal, and texts beyond a Mahalanobis distance are rejected.

Scale: texts are read once; later steps work on a few numbers per document, and
each step aggregates before it shuffles, so a group of any size is no burden
for a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblogs.llm.words import words
from weblogs.session import materialize, shared_folder

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 50
KEPT_SHARE = 0.75
STEPS = 5
LEAST_GROUP = 200
PARTS = 32
#: Median of the chi-squared distribution with five degrees of freedom.
CHI2_MEDIAN = 4.351
CUTOFF = 60.0
#: For each transformed statistic, the spread below which differences say nothing about quality.
FINEST = (0.5, 0.25, 0.25, 0.25, 0.05)
SIZE = len(FINEST)


def _repeated_words(found: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the array of words."""
    windows = F.transform(F.sequence(F.lit(0), F.size(found) - 3), lambda i: F.struct(
        F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)).alias("window"), i.alias("at")))

    def places(ordered: Column) -> Column:
        same = lambda x, i: F.get(ordered, i)["window"] == x["window"]
        twice = F.filter(ordered, lambda x, i: F.coalesce(same(x, i + 1), F.lit(False)) | F.coalesce(
            (i > 0) & same(x, F.greatest(i - 1, F.lit(0))), F.lit(False)))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

    once = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    counted = once(windows, lambda w: F.when(
        F.size(F.array_distinct(F.transform(w, lambda x: x["window"]))) == F.size(w), 0).otherwise(
        once(F.sort_array(w), lambda ordered: once(places(ordered), covered))))
    return F.when(F.size(found) < 4, 0).otherwise(counted)


def text_statistics(docs: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the counts n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of every text; 0 for null."""
    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.length("text") - F.length(F.translate("text", chars, ""))
    rows = docs.select(*keys, text.alias("text"))
    rows = rows.withColumns({"found": words("text"), "lines": F.filter(
        F.split("text", "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\f\r", "")) > 0)})
    return rows.select(
        *keys,
        F.size("found").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("found")).cast("long").alias("n_repeat_words"),
    )


def _transformed() -> list[Column]:
    """The statistics on scales where clean texts are roughly normal."""
    per_word = lambda c, times: F.log1p(times * F.col(c) / F.greatest("n_words", F.lit(1)))
    return [F.log1p("n_words"), F.col("word_chars") / F.greatest("n_words", F.lit(1)), per_word("n_symbols", 20),
            per_word("n_dup_lines", 20), F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))]


def _of_group(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with what was found for their group; a group's rows are dealt over ``PARTS`` join keys."""
    return rows.join(found.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), ["group", "part"])


def _estimate(rows: DataFrame) -> DataFrame:
    """Per group: the mean m_i and the Cholesky factor l_i_j of the covariance of x_0, x_1, ..."""
    pairs = [(i, j) for i in range(SIZE) for j in range(i + 1)]
    shape = rows.groupBy("group").agg(
        *(F.avg(f"x_{i}").alias(f"m_{i}") for i in range(SIZE)),
        *(F.covar_pop(f"x_{i}", f"x_{j}").alias(f"c_{i}_{j}") for i, j in pairs))
    for i, j in pairs:
        rest = F.col(f"c_{i}_{j}") + (FINEST[i] ** 2 if i == j else 0)
        for k in range(j):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        shape = shape.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return shape.drop(*(f"c_{i}_{j}" for i, j in pairs))


def _distances(rows: DataFrame, shape: DataFrame) -> DataFrame:
    """``rows`` with their squared Mahalanobis distance from their group's centre."""
    names, joined = rows.columns, _of_group(rows, shape)
    for i in range(SIZE):
        rest = F.col(f"x_{i}") - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    return joined.select(*names, sum(F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(SIZE)).alias("distance"))


def _centre_by_medians(rows: DataFrame) -> DataFrame:
    """A first estimate that junk hardly moves: medians, and quartile ranges as spreads."""
    quartiles = rows.groupBy("group").agg(*(
        F.percentile_approx(f"x_{i}", [0.25, 0.5, 0.75]).alias(f"q_{i}") for i in range(SIZE)))
    spread = lambda i: F.sqrt(F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, 2) + FINEST[i] ** 2)
    return quartiles.select("group", *(F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(SIZE)), *(
        (spread(i) if i == j else F.lit(0.0)).alias(f"l_{i}_{j}") for i in range(SIZE) for j in range(i + 1)))


def judged(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """The verdict on every row of ``docs``, with its statistics and distance.

    Returns doc_id, the five counts, base_failed (under 50 words, or over half
    of the words in repeated windows), distance and kept.  Null languages and
    sources are groups like any other.  Groups of under ``LEAST_GROUP`` texts that
    pass the base rules are judged together with the other small groups of
    their language, and if those are few too, with those of all languages; texts that fail the base rules have
    no distance.  Repeated rows return once each.
    """
    shared_folder(docs.sparkSession)
    stats = materialize(text_statistics(docs, "doc_id", "lang", "source"), "text-statistics")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed)
    passed = stats.where(~failed)
    key = lambda *names: F.to_json(F.array(*names), {"ignoreNullFields": "false"})
    fine, wide = key("lang", "source"), key("lang")
    sizes = passed.groupBy(fine.alias("fine"), wide.alias("wide")).agg(F.count("*").alias("n"))
    small = F.col("n") < LEAST_GROUP
    of_language = sizes.groupBy("wide").agg(F.sum(F.when(small, F.col("n"))).alias("all"))
    groups = sizes.join(of_language, "wide").select("fine", F.when(~small, F.col("fine")).when(
        F.col("all") >= LEAST_GROUP, F.col("wide")).otherwise("all").alias("group"))
    rows = passed.withColumn("fine", fine).join(groups, "fine").select(
        "doc_id", *stats.columns[3:], "group", F.pmod(F.xxhash64("doc_id", "n_words"), F.lit(PARTS)).cast("int").alias("part"),
        *(x.alias(f"x_{i}") for i, x in enumerate(_transformed())))
    rows = materialize(rows, "transformed-statistics")

    shape = _centre_by_medians(rows).checkpoint()
    for _ in range(STEPS):
        near = _distances(rows, shape)
        reach = near.groupBy("group").agg(F.percentile_approx("distance", KEPT_SHARE).alias("reach"))
        shape = _estimate(_of_group(near, reach).where("distance <= reach")).checkpoint()
    near = _distances(rows, shape)
    middle = near.groupBy("group").agg(F.percentile_approx("distance", 0.5).alias("middle"))
    scaled = F.col("distance") * CHI2_MEDIAN / F.greatest("middle", F.lit(CHI2_MEDIAN / 4))
    verdicts = _of_group(near, middle).withColumn("distance", scaled).withColumn("kept", F.col("distance") <= cutoff)
    names = ["doc_id", *stats.columns[3:], "distance", "kept"]
    rejected = stats.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    return verdicts.select(names).union(rejected.select(names))
