"""Find the top collocations per language using best-first branch and bound.

A phrase that occurs ``a`` times is scored by the minimum Dice coefficient over its splits, ``2a / (l + r)``,
where ``l`` and ``r`` are the counts of the left and right subphrases. Consider the split after the first word:
the suffix occurs at least as often as the full phrase, and no phrase occurs more often than its prefixes. So
``2a / (count of the first word + a)`` is an upper bound on the score of a phrase and all that start with it.

The frontier starts with the frequent bigrams. Each pass over the corpus extends the phrases with the
highest bounds by one word, which also shows whether a longer phrase covers them. The search ends when
every bound in the frontier is below its language's top-k cutoff score, so ties at the cutoff are
resolved too. Most phrases of three or more words are never counted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.functions import ColumnOrName, as_column
from tideway.llm.phrase_counts import PhraseCounter
from tideway.patterns.lookup import Lookup
from tideway.patterns.ordered import top_n_per_key
from tideway.patterns.skew import salted_join
from tideway.sources.output import stage

_PHRASE_KEY = ["lang", "phrase"]
# Scores are in millionths.
_MAX_SCORE = 1_000_000
_RANKING_TASKS = 64


@dataclass(frozen=True)
class CollocationRules:
    """Settings for selecting each language's ``top`` phrases of 2 to ``max_words`` words.

    A phrase must occur at least ``min_count`` times, and is dropped if a longer qualifying phrase accounts for
    at least ``covered_percent`` of its occurrences. The first pass expands ``widening * top`` phrases per
    language, and each later pass expands ``widening`` times as many as the previous one. ``widening`` only
    trades the number of passes against counting work, and never changes the result.
    """

    top: int = 2000
    min_count: int = 30
    max_words: int = 4
    covered_percent: int = 80
    widening: int = 8

    def __post_init__(self):
        if self.max_words < 2 or min(self.top, self.min_count, self.widening) < 1:
            raise ValueError(
                "Phrases need two words or more, and top, min_count and widening must be positive."
            )


def find_collocations(
    documents: DataFrame, rules: CollocationRules = CollocationRules()
) -> DataFrame:
    """Return ``lang``, ``rank``, ``phrase``, the counts ``a``, ``l`` and ``r``, total words ``n``, and ``score``.

    Scores are rounded down, and the first split is used if several share the lowest score. Ranking ties are
    broken by count, then by phrase in byte order. A null ``lang`` defaults to ``und``, null or empty text has
    no words, long texts are not truncated, and duplicate rows are each counted. Other columns are ignored.
    Languages with no frequent phrase are omitted, so empty input produces empty output.
    """
    texts = documents.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text"
    )
    counter = PhraseCounter(texts, rules.min_count)
    base_counts = stage(counter.words_and_pairs())
    frontier = stage(
        _with_score_bounds(
            _with_count(
                base_counts.filter("size = 2"),
                _take_words(1),
                base_counts,
                "first",
                rules,
            )
        )
    )
    top_phrases = _score_phrases(frontier.limit(0), base_counts, rules)
    n_to_expand = rules.top
    while not frontier.isEmpty():
        n_to_expand *= rules.widening
        flagged = _with_threshold_flag(
            frontier, "bound", _kth_largest_per_language(frontier, "bound", n_to_expand)
        )
        selected = stage(flagged.filter("reaches").drop("reaches"))
        scored, children = _expand_frontier(counter, selected, base_counts, rules)
        top_phrases = stage(
            _rank_top_phrases(top_phrases.unionByName(scored), rules.top).drop("rank")
        )
        unexpanded = flagged.filter("NOT reaches").drop("reaches").unionByName(children)
        frontier = _with_threshold_flag(
            unexpanded,
            "bound",
            _kth_largest_per_language(top_phrases, "score", rules.top),
        )
        frontier = stage(frontier.filter("reaches").drop("reaches"))
    totals = base_counts.filter("size = 0").select("lang", F.col("a").alias("n"))
    ranked = _rank_top_phrases(top_phrases, rules.top).join(totals, "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _expand_frontier(
    counter: PhraseCounter,
    selected: DataFrame,
    base_counts: DataFrame,
    rules: CollocationRules,
) -> tuple[DataFrame, DataFrame]:
    """Run one pass, returning the scored phrases known to be uncovered and the children to add to the frontier."""
    # Also extend the selected phrases' prefixes and suffixes, since scoring the children's splits needs those counts.
    subphrases = selected.select(
        F.explode(F.sequence(F.lit(2), "size")).alias("k"), "phrase"
    )
    subphrases = subphrases.select(
        F.explode(F.array(_take_words(F.col("k")), _take_words(-F.col("k")))).alias(
            "phrase"
        )
    )
    extensions = stage(
        counter.extensions(subphrases, range(2, max(rules.max_words, 3)))
    )
    extensions = extensions.filter(F.col("size") <= rules.max_words)

    prefix_and_suffix = F.array(
        _take_words(F.col("size") - 1), _take_words(1 - F.col("size"))
    )
    max_counts = (
        extensions.select("lang", F.explode(prefix_and_suffix).alias("phrase"), "a")
        .groupBy(_PHRASE_KEY)
        .agg(F.max("a").alias("most"))
    )
    is_covered = 100 * _to_decimal("most") >= rules.covered_percent * _to_decimal("a")
    uncovered = (
        selected.join(max_counts, _PHRASE_KEY, "left")
        .filter(F.isnull("most") | ~is_covered)
        .drop("most")
    )

    parents = selected.select(
        "lang", F.col("phrase").alias("parent"), "first", _max_extensions(rules)
    )
    children = extensions.withColumn("parent", prefix_and_suffix[0])
    children = salted_join(
        children, parents, ["lang", "parent"], spread_by=["phrase"]
    ).drop("parent", "n_rows")
    children = stage(_with_score_bounds(children))
    is_leaf = F.col("size") == rules.max_words
    return _score_phrases(
        uncovered.unionByName(children.filter(is_leaf)),
        base_counts.union(extensions),
        rules,
    ), children.filter(~is_leaf)


def _score_phrases(
    phrases: DataFrame, counts: DataFrame, rules: CollocationRules
) -> DataFrame:
    """Return each phrase with the ``score``, ``l`` and ``r`` of its lowest-scoring split."""
    k = F.col("k")
    splits = phrases.select(
        *_PHRASE_KEY,
        "a",
        "size",
        F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"),
    )
    split_sides = splits.withColumn("side", F.explode(F.array(k, k - F.col("size"))))
    left_count = F.max_by("n_part", "side")
    right_count = F.min_by("n_part", "side")
    return (
        _with_count(split_sides, _take_words(F.col("side")), counts, "n_part", rules)
        .repartition(*_PHRASE_KEY)
        .groupBy(*_PHRASE_KEY, "a", "k")
        .agg(
            F.struct(
                _dice_score(left_count, right_count).alias("score"),
                "k",
                left_count.alias("l"),
                right_count.alias("r"),
            ).alias("cut")
        )
        .groupBy(*_PHRASE_KEY, "a")
        .agg(F.min("cut").alias("cut"))
        .select(*_PHRASE_KEY, "a", "cut.l", "cut.r", "cut.score")
    )


def _with_count(
    df: DataFrame,
    subphrase: Column,
    counts: DataFrame,
    output_col: str,
    rules: CollocationRules,
) -> DataFrame:
    """Add the count of each row's ``subphrase``. The join is salted because common words skew the join key."""
    subphrase_counts = counts.select(
        "lang",
        F.col("phrase").alias("part"),
        F.col("a").alias(output_col),
        _max_extensions(rules),
    )
    df = df.withColumn("part", subphrase)
    return salted_join(
        df,
        subphrase_counts,
        ["lang", "part"],
        spread_by=["phrase"],
        never_broadcast=True,
    ).drop("part", "n_rows")


def _max_extensions(rules: CollocationRules) -> Column:
    """Return the maximum number of frequent phrases of a given length that can start, or end, with a phrase."""
    return (F.col("a") / rules.min_count).alias("n_rows")


def _with_score_bounds(phrases: DataFrame) -> DataFrame:
    return phrases.withColumn("bound", _dice_score(F.col("first"), F.col("a")))


def _kth_largest_per_language(df: DataFrame, value_col: str, k: int) -> Lookup:
    """Return the k-th largest ``value_col`` for each language with at least ``k`` rows.

    Uses a histogram, which has at most 1,000,001 rows per language regardless of input size.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc(value_col))
    )
    candidates = (
        df.groupBy("lang", value_col)
        .count()
        .withColumn("so_far", cumulative_count)
        .filter(F.col("so_far") >= k)
    )
    return Lookup(
        candidates.groupBy("lang").agg(F.max(value_col).alias("least")), "lang"
    )


def _with_threshold_flag(
    df: DataFrame, value_col: str, thresholds: Lookup
) -> DataFrame:
    """Add a ``reaches`` flag that is true if ``value_col`` meets its language's threshold, or if there is none.

    ``thresholds`` comes from :func:`_kth_largest_per_language`.
    """
    meets_threshold = F.col(value_col) >= F.coalesce("least", F.lit(0))
    return (
        thresholds.join(df, "left", spread_by="phrase")
        .withColumn("reaches", meets_threshold)
        .drop("least")
    )


def _rank_top_phrases(scored: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` phrases per language, ranking hash buckets first so no task sorts an entire language."""
    sort_keys = [F.desc("score"), F.desc("a"), "phrase"]
    bucketed = scored.withColumn(
        "share", F.pmod(F.xxhash64("phrase"), F.lit(_RANKING_TASKS))
    )
    candidates = top_n_per_key(bucketed, ["lang", "share"], sort_keys, top_n).drop(
        "share"
    )
    return top_n_per_key(candidates, ["lang"], sort_keys, top_n).withColumn(
        "rank", F.col("rank").cast("long")
    )


def _take_words(count: Column | int) -> Column:
    """Return the first ``count`` words of ``phrase``, or the last ``-count`` words if ``count`` is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.lit(count))


def _to_decimal(count: ColumnOrName) -> Column:
    return as_column(count).cast("decimal(20,0)")


def _dice_score(left_count: Column, right_count: Column) -> Column:
    return F.call_function(
        "div",
        2 * _MAX_SCORE * _to_decimal("a"),
        _to_decimal(left_count) + _to_decimal(right_count),
    )
