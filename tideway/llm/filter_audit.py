"""Audit how many documents each pipeline filter removes under every possible filter order.

The texts are read once. Each filter is then represented by its posting lists: the sorted ids of the documents
that fail it, per part and id range. A filter removes the set difference between its list and the union of
the preceding filters' lists. Ranges are disjoint, so the sizes of these differences can be summed across them.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, islice, permutations
from math import factorial
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.llm.batches import map_rows
from tideway.llm.columns import null_to_empty
from tideway.llm.postings import difference, union
from tideway.patterns.skew import salted_join
from tideway.patterns.staging import evaluate_once
from tideway.sources.output import stage

IDS_PER_RANGE = 1 << 14
# Eight filters already have 40,320 orders, and each part has a row per order and step.
MAX_FILTERS = 8


def evaluate_standard_filters(documents: DataFrame, part: str = "source") -> DataFrame:
    """Return ``part``, ``doc_id`` and ``fails``, a struct of failure flags for five common filters.

    A document fails ``A`` if it has under 200 words, ``B`` if under half of its words are distinct, ``C`` if
    over 2% of its characters are A to Z, ``D`` if it contains any of ``#$%&*|``, and ``E`` if a smaller
    ``doc_id`` in any part has the same text. A null text or part is treated as empty, and long texts are not
    truncated. Duplicate rows are preserved and do not cause each other to fail ``E``. A null id is neither
    smaller nor larger than any other. Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(
        null_to_empty(part).alias("part"), "doc_id", null_to_empty("text").alias("text")
    )
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]"), "")
    n_words = F.size("words").cast("long")
    n_uppercase = F.regexp_count("text", F.lit("[A-Z]")).cast("long")
    flagged = stage(
        evaluate_once(texts, words=words).select(
            "part",
            "doc_id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            (n_words < 200).alias("A"),
            (100 * F.size(F.array_distinct("words")).cast("long") < 50 * n_words).alias(
                "B"
            ),
            (100 * n_uppercase > 2 * F.length("text").cast("long")).alias("C"),
            F.col("text").rlike(r"[#$%&*|]").alias("D"),
        )
    )
    digest_stats = flagged.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    joined = salted_join(
        flagged,
        stage(digest_stats.filter("n_rows > 1")),
        ["digest"],
        "left",
        spread_by=["doc_id"],
    )
    is_duplicate = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))
    return joined.select(
        "part", "doc_id", F.struct(*"ABCD", is_duplicate.alias("E")).alias("fails")
    )


def with_labels(
    failures: DataFrame, labels: DataFrame, kinds: Mapping[str, Column]
) -> DataFrame:
    """Add a ``labelled`` struct with a flag per condition in ``kinds``, true if any label row for the id matches."""
    label_flags = F.struct(
        *(F.bool_or(condition).alias(name) for name, condition in kinds.items())
    )
    return failures.join(
        labels.groupBy("doc_id").agg(label_flags.alias("labelled")), "doc_id", "left"
    )


def build_posting_lists(
    failures: DataFrame, ids_per_range: int = IDS_PER_RANGE
) -> DataFrame:
    """Return one row per ``part`` and range of at most ``ids_per_range`` documents, which splits up skewed parts.

    ``doc_ids`` lists a range's documents in order. The boolean fields of ``fails`` and the optional ``labelled``
    struct become sorted lists of indexes into ``doc_ids``, so every row is counted even if its id is null or
    duplicated. A null filter result counts as a pass.
    """
    flags = {
        name: failures.schema[name].dataType.names
        for name in ("fails", "labelled")
        if name in failures.columns
    }
    flag_cols = [
        F.col(struct)[name] for struct, names in flags.items() for name in names
    ]
    flagged = failures.select("part", "doc_id", F.array(*flag_cols).alias("flags"))
    part_type, id_type = (
        failures.schema[name].dataType.simpleString() for name in ("part", "doc_id")
    )
    ranges = map_rows(
        flagged.repartitionByRange("part", "doc_id").sortWithinPartitions(
            "part", "doc_id"
        ),
        partial(_build_inverted_index, ids_per_range),
        f"part {part_type}, doc_ids array<{id_type}>, lists array<array<int>>",
    )
    postings = (F.col("lists")[i] for i in range(len(flag_cols)))
    structs = (
        F.struct(*(next(postings).alias(name) for name in names)).alias(struct)
        for struct, names in flags.items()
    )
    return ranges.select("part", "doc_ids", *structs)


def audit_filters(postings: DataFrame, separator: str = "") -> DataFrame:
    """Aggregate :func:`build_posting_lists` output per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``filter_order`` is the filter names joined by ``separator``, and ``filter`` is the one applied at that step.
    Counts are of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail it but were already
    removed), ``unique_fails`` (fail only this filter), and ``<kind>_lost`` (removed with that kind of label).
    ``shapley`` is the filter's ``removed`` summed over all orders: its Shapley value times the number of orders.
    """
    filters = postings.schema["fails"].dataType.names
    kinds = (
        postings.schema["labelled"].dataType.names
        if "labelled" in postings.columns
        else []
    )
    if len(filters) > MAX_FILTERS:
        raise ValueError(
            f"{len(filters)} filters have too many orders to list; audit at most {MAX_FILTERS} at once."
        )
    metrics = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *(f"{kind}_lost" for kind in kinds),
        "shapley",
    ]
    flat = postings.select(
        "part",
        F.size("doc_ids"),
        "fails.*",
        *(F.col("labelled")[kind] for kind in kinds),
    )
    schema = f"part {postings.schema['part'].dataType.simpleString()}, before int, own int, counts array<long>"
    counts = map_rows(
        flat.toDF(*map(str, range(len(flat.columns)))),
        partial(_count_by_filter_subset, len(filters)),
        schema,
    )
    sums = (F.sum(F.col("counts")[i]).alias(name) for i, name in enumerate(metrics))
    steps = postings.sparkSession.createDataFrame(
        list(_steps(filters, separator)),
        "filter_order string, step int, filter string, before int, own int",
    )
    audited = (
        counts.groupBy("part", "before", "own")
        .agg(*sums)
        .join(F.broadcast(steps), ["before", "own"])
    )
    return audited.select("part", "filter_order", "step", *metrics, "filter")


def _steps(filters: Sequence[str], separator: str) -> Iterator[tuple]:
    for order in permutations(range(len(filters))):
        order_name = separator.join(filters[filter_idx] for filter_idx in order)
        for step, filter_idx in enumerate(order):
            yield order_name, step + 1, filters[filter_idx], sum(
                1 << prev_idx for prev_idx in order[:step]
            ), filter_idx


def _build_inverted_index(ids_per_range: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for part, part_rows in groupby(rows, itemgetter(0)):
        while range_rows := list(islice(part_rows, ids_per_range)):
            _, doc_ids, flags = zip(*range_rows)
            yield part, doc_ids, [
                [i for i, is_set in enumerate(flag) if is_set] for flag in zip(*flags)
            ]


def _count_by_filter_subset(n_filters: int, ranges: Iterator[tuple]) -> Iterator[tuple]:
    """Yield audit counts for each range, filter and subset of preceding filters, encoded as a bitmask."""
    masks = range(1 << n_filters)
    for part, n_docs, *postings in ranges:
        fail_postings, label_postings = postings[:n_filters], postings[n_filters:]
        failed_any = [
            union(ids for i, ids in enumerate(fail_postings) if mask >> i & 1)
            for mask in masks
        ]
        for filter_idx, ids in enumerate(fail_postings):
            removals = {
                mask: difference(ids, failed_any[mask])
                for mask in masks
                if not mask >> filter_idx & 1
            }
            n_unique = len(removals[max(removals)])
            shapley = sum(
                _count_orderings(mask.bit_count(), n_filters) * len(removed)
                for mask, removed in removals.items()
            )
            for mask, removed in removals.items():
                n_lost = (
                    len(removed) - len(difference(removed, label_ids))
                    for label_ids in label_postings
                )
                n_kept = n_docs - len(failed_any[mask | 1 << filter_idx])
                yield part, mask, filter_idx, [
                    n_kept,
                    len(removed),
                    len(ids) - len(removed),
                    n_unique,
                    *n_lost,
                    shapley,
                ]


def _count_orderings(n_preceding: int, n_filters: int) -> int:
    """Count the orders in which a filter is preceded by exactly a given set of ``n_preceding`` filters."""
    return factorial(n_preceding) * factorial(n_filters - 1 - n_preceding)
