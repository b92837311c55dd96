"""Quality rules: documents whose statistics are far from their peers'.

Every text gets a few counts (words, symbols, repeated lines and phrases).
Documents of one language and source form a group; its centre and spread come
from the half to three quarters of the group that lie closest together (minimum
covariance determinant), so junk in the group doesn't widen what passes as
normal.  A document too far out by Mahalanobis distance is rejected.  The fewer
documents a group has, the more its model is drawn towards that of its language,
and this one towards the whole corpus.

All of it is DataFrame functions.  A step of the estimate is one aggregation:
documents fall into narrow bins of distance, each bin keeps its sums and
products, and running totals over the bins give the moments of the closest
share of the group.  A group of any size costs a few hundred rows after that.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.workspace import settle

SPACE, WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["x0", "x1", "x2", "x3"]
PAIRS = list(combinations_with_replacement(range(len(FEATURES)), 2))

#: Share of a group that its centre and spread are taken from.
CORE = 0.75
#: Turns the spread of that share of a four-dimensional normal into the whole's.
CORE_TO_WHOLE = 1.49
#: Spread below which a statistic counts as constant, in transformed units.
LEAST_SPREAD = 0.15
#: Squared distance beyond which a document is rejected; a normal group has
#: one such document in 10^12.
FARTHEST = 64.0
#: A group of so many documents counts half in its own model; the other half comes
#: from its whole language, whose model is made with the whole corpus alike.
HALF_OWN = 200
#: Groups to send to all tasks at most; more are joined by shuffle.
BROADCAST_GROUPS = 100_000
STEPS = 12


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once for each row."""
    return F.transform(F.array(value), use)[0]


def _repeated(words: Column, n: int) -> Column:
    """Words inside runs of n words that the text has twice or more."""

    def covered(runs: Column) -> Column:
        def twice(run: Column, i: Column) -> Column:
            return (run["h"] == F.get(runs, i - 1)["h"]) | (run["h"] == F.get(runs, i + 1)["h"])

        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        places = F.sort_array(F.transform(F.filter(runs, lambda r, i: F.coalesce(twice(r, i), F.lit(False))), lambda r: r["at"]))
        step = lambda t, at: F.struct((at + n).alias("end"), (t["n"] + at + n - F.greatest(at, t["end"])).alias("n"))
        return F.aggregate(places, start, step, lambda t: t["n"])

    def count(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_let(placed, covered))

    def run_hashes(h: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(h) - n), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(n)]))
        return F.when(F.size(h) > n, _let(runs, count)).otherwise(0)

    return _let(F.transform(words, lambda w: F.xxhash64(w)), run_hashes)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts of each ``text``, all zero for a null one: ``n_words`` (runs
    without ASCII white space), ``word_chars`` (their code points),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_lines`` (with a word), ``n_dup_lines``
    (of these, equal to an earlier one), ``n_repeat_words`` (in five-word runs
    found twice or more).  Columns of these names are replaced."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(WORD)))
    words = F.array_remove(F.split(text, SPACE), "")
    long = lambda c: c.cast("long")
    return (
        docs.withColumns({"_words": words, "_lines": lines})
        .withColumns(
            {
                "n_words": long(F.size("_words")),
                "word_chars": long(F.length(F.array_join("_words", ""))),
                "n_symbols": long(F.regexp_count(text, F.lit(r"[#*$%&|<>]"))),
                "n_lines": long(F.size("_lines")),
                "n_dup_lines": long(F.size("_lines") - F.size(F.array_distinct("_lines"))),
                "n_repeat_words": long(_repeated(F.col("_words"), 5)),
            }
        )
        .drop("_words", "_lines")
    )


def base_failed() -> Column:
    """Too short, or more than a fifth of the words in repeated runs."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _features() -> dict[str, Column]:
    """Logarithms of smoothed ratios: a short text, whose ratios scatter, is
    drawn towards the usual ones."""
    n, chars = F.col("n_words"), F.col("word_chars")
    return {
        "x0": 4 * F.log((chars + 250) / (n + 50)),
        "x1": F.log(F.col("n_symbols") / (chars + 400) + 0.01),
        "x2": F.log(F.col("n_dup_lines") / (F.col("n_lines") + 20) + 0.1),
        "x3": F.log(F.col("n_repeat_words") / (n + 100) + 0.1),
    }


def _distance() -> Column:
    """Squared Mahalanobis distance by forward substitution in the factor."""
    solved: list[Column] = []
    for i, x in enumerate(FEATURES):
        rest = F.col(x) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{j}{i}") * F.col(f"y{j}")
        solved.append(rest / F.col(f"l{i}{i}"))
    return solved


def _with_distance(rows: DataFrame) -> DataFrame:
    for i, y in enumerate(_distance()):
        rows = rows.withColumn(f"y{i}", y)
    total = reduce(lambda a, b: a + b, [F.col(f"y{i}") * F.col(f"y{i}") for i in range(len(FEATURES))])
    return rows.withColumn("distance", total).drop(*[f"y{i}" for i in range(len(FEATURES))])


def _factored(groups: DataFrame) -> DataFrame:
    """Cholesky factor l of the covariances c, and its determinant."""
    for i in range(len(FEATURES)):
        for j in range(i, len(FEATURES)):
            rest = F.col(f"c{i}{j}")
            for k in range(i):
                rest = rest - F.col(f"l{k}{i}") * F.col(f"l{k}{j}")
            low = LEAST_SPREAD
            groups = groups.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(low * low))) if i == j else rest / F.col(f"l{i}{i}"))
    det = reduce(lambda a, b: a + b, [F.log(f"l{i}{i}") for i in range(len(FEATURES))])
    return groups.withColumn("log_det", det)


MODEL = ["lang", "source", "size", "log_det", *[f"m{i}" for i in range(len(FEATURES))], *[f"{k}{i}{j}" for k in "cl" for i, j in PAIRS]]


def _joined(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row with the model of its ``_lang`` and ``_source``."""
    small = groups.count() <= BROADCAST_GROUPS
    own = groups.withColumnsRenamed({"lang": "g_lang", "source": "g_source"})
    own = F.broadcast(own) if small else own
    return rows.join(own, F.col("_lang").eqNullSafe(F.col("g_lang")) & F.col("_source").eqNullSafe(F.col("g_source")), "left").drop("g_lang", "g_source")


def _own_group() -> Column:
    return F.concat(F.lit("="), F.coalesce("source", F.lit("")))


def _blended(groups: DataFrame, wider: DataFrame, same: Column | None) -> DataFrame:
    """Each model mixed with that of a wider group, by its number of documents."""
    names = [*[f"m{i}" for i in range(len(FEATURES))], *[f"c{i}{j}" for i, j in PAIRS]]
    wider = wider.select(F.col("lang").alias("w_lang"), *[F.col(c).alias(f"w_{c}") for c in names])
    both = groups.join(wider, same) if same is not None else groups.join(F.broadcast(wider))
    own = F.col("size") / (F.col("size") + HALF_OWN)
    mixed = {f"m{i}": own * F.col(f"m{i}") + (1 - own) * F.col(f"w_m{i}") for i in range(len(FEATURES))}
    for i, j in PAIRS:
        apart = (F.col(f"m{i}") - F.col(f"w_m{i}")) * (F.col(f"m{j}") - F.col(f"w_m{j}"))
        mixed[f"c{i}{j}"] = own * F.col(f"c{i}{j}") + (1 - own) * F.col(f"w_c{i}{j}") + own * (1 - own) * apart
    return both.select("lang", "source", "size", *[v.alias(k) for k, v in mixed.items()])


def fit(stats: DataFrame) -> DataFrame:
    """Centre and spread of each language and source, taken from its core and
    drawn towards those of the language and the corpus where it is small.

    ``stats`` is what :func:`text_statistics` returns, without the texts.
    Documents that fail the base rules are left out.
    """
    # '*' is a whole language, '**' the whole corpus.
    rows = stats.where(~base_failed()).select("lang", F.explode(F.array(_own_group(), F.lit("*"), F.lit("**"))).alias("_source"), *[v.alias(k) for k, v in _features().items()])
    rows = settle(rows.select(F.when(F.col("_source") != "**", F.col("lang")).alias("_lang"), "_source", *FEATURES), "group-rows")

    middle = [F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(x) for x in FEATURES]
    groups = rows.groupBy("_lang", "_source").agg(F.count("*").alias("size"), *middle)
    for i, x in enumerate(FEATURES):
        groups = groups.withColumn(f"m{i}", F.col(x)[1])
    for i, j in PAIRS:
        spread = (F.col(FEATURES[i])[2] - F.col(FEATURES[i])[0]) / 1.35
        groups = groups.withColumn(f"c{i}{j}", spread * spread if i == j else F.lit(0.0))
    names = {"_lang": "lang", "_source": "source"}
    groups = settle(_factored(groups).withColumnsRenamed(names).select(*MODEL), "groups")

    before = None
    for _ in range(STEPS):
        groups = settle(_step(rows, groups), "groups")
        after = groups.agg(F.sum("log_det")).first()[0]
        if before is not None and abs(after - before) < 1e-3 * max(1.0, abs(before)):
            break
        before = after
    source = F.col("source")
    corpus, langs = groups.where(source == "**"), groups.where(source == "*")
    langs = _blended(langs, corpus, None)
    own = _blended(groups.where(source.startswith("=")), langs, F.col("lang").eqNullSafe(F.col("w_lang")))
    # Groups whose documents all fail the base rules have no model of their own.
    everyone = own.unionByName(langs).unionByName(corpus.select(*own.columns))
    return settle(_factored(everyone).select(*MODEL), "quality-model")


def _step(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Moments of the closest ``CORE`` of each group under its last model."""
    binned = _with_distance(_joined(rows, groups)).withColumn("bin", F.floor(20 * F.log(F.col("distance") + 0.01)))
    sums = {"n": F.count("*")} | {f"s{i}": F.sum(x) for i, x in enumerate(FEATURES)}
    sums |= {f"p{i}{j}": F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in PAIRS}
    bins = binned.groupBy("_lang", "_source", "size", "bin").agg(*[v.alias(k) for k, v in sums.items()])
    near = Window.partitionBy("_lang", "_source").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = bins.withColumns({k: F.sum(k).over(near) for k in sums}).where(F.col("n") >= CORE * F.col("size"))
    core = bins.groupBy("_lang", "_source", "size").agg(F.min(F.struct("bin", *sums)).alias("core"))
    core = core.select(F.col("_lang").alias("lang"), F.col("_source").alias("source"), "size", "core.*")
    core = core.withColumns({f"m{i}": F.col(f"s{i}") / F.col("n") for i in range(len(FEATURES))})
    spread = {f"c{i}{j}": CORE_TO_WHOLE * (F.col(f"p{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")) for i, j in PAIRS}
    return _factored(core.withColumns(spread)).select(*MODEL)


def judge(stats: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` (squared; null for a language and source
    of which every document fails the base rules) and ``kept``."""
    columns = [c for c in stats.columns if c not in ("base_failed", "distance", "kept")]
    whole = F.struct(*columns).alias("_row")  # apart from the model's columns
    features = [v.alias(k) for k, v in _features().items()]
    rows = stats.select(whole, F.col("lang").alias("_lang"), _own_group().alias("_source"), "n_words", "n_repeat_words", *features)
    rows = _with_distance(_joined(rows, groups.where(F.col("source").startswith("="))))
    return rows.select(
        "_row.*",
        base_failed().alias("base_failed"),
        "distance",
        (~base_failed() & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST)).alias("kept"),
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` (text, lang, source and others) but the text,
    with its statistics and the verdict ``kept``, one row for each.

    A null language or source is a value like any other.  A null or blank text
    fails the base rules.
    """
    stats = settle(text_statistics(docs).drop("text"), "text-statistics")
    return judge(stats, fit(stats))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, unchanged."""
    counted = text_statistics(docs.select(F.struct(*docs.columns).alias("document"), "text", "lang", "source"))
    model = fit(settle(counted.select("lang", "source", *COUNTS, "n_lines"), "text-statistics"))
    return judge(counted.drop("text"), model).where("kept").select("document.*")
