"""Idempotent, crash-safe upserts on plain Parquet."""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date
from itertools import chain, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tideway.errors import StoreMismatchError
from tideway.functions import ColumnOrName
from tideway.functions.times import truncate_to_day
from tideway.patterns.bloom import might_contain
from tideway.patterns.lookup import Lookup
from tideway.patterns.ordered import first_row_per_key
from tideway.patterns.sizing import estimate_partitions
from tideway.patterns.staging import evaluate_once
from tideway.sources.files import exists, escape_glob, read_text, write_text_atomic
from tideway.sources.loads import BUCKET, Buckets, Load, Loads, n_buckets_with

REVISION = "revision"
# Spark can skip Parquet row groups and pages on a date but not on a timestamp_ntz, so each row also stores its date.
_KEY_DAY = "key_day"

BUCKET_BYTES = 256 << 20
LOADS_PER_MERGE = 8
# Runs of 64 consecutive integer keys hash to the same bucket, so a key range spans few buckets.
_RUN_BITS = 6


class KeyedTable:
    """A Parquet table with one current row per key, using null-safe key equality.

    A load appends only new and changed rows: a new key gets ``revision`` 0, and a changed row gets
    the next revision of its key. Loads are idempotent, and a partially written load is not visible
    to readers. Concurrent writers are not supported. The schema and keys are recorded in the table
    directory, and a directory that contains a different table raises :class:`StoreMismatchError`.

    The table is partitioned by the key columns in ``partition_by``, which must have low cardinality, and by the
    year of the key column ``time``, which must not be null, then bucketed by the first key. A partition starts
    with one bucket, and the count at least quadruples whenever the average bucket size exceeds ``BUCKET_BYTES``.
    A load reads only the affected buckets, pruned to the affected dates and key range. Once a bucket has
    ``LOADS_PER_MERGE`` loads at the same level, they are compacted, which drops superseded revisions and
    keeps write amplification logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        time: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.values = [name for name in self.schema.names if name not in self.keys]
        self.partition_by = list(partition_by)
        self.time = time
        self._year = {"year": F.year(time)} if time else {}
        self._day = {_KEY_DAY: truncate_to_day(time)} if time else {}
        self.loads = Loads(spark, path, [*partition_by, *self._year])
        columns = {field.name: field.dataType.simpleString() for field in self.schema}
        self._description = json.dumps(
            {"keys": self.keys, "folders": self.loads.partition_by, "columns": columns}
        )

    def is_stored(self) -> bool:
        """Return whether the directory contains table metadata that matches this definition."""
        return read_text(self.spark, f"{self.path}/_table.json") == self._description

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows. No shuffle is needed if few rows were updated since the last compaction.

        ``near`` restricts the result to rows that match it on every key column it contains, comparing timestamps
        by date. It must include the first key and the key columns that the table is partitioned by.
        """
        if near is not None:
            return self._newest(self._revisions_near(near)[0]).select(
                *self.schema.names
            )
        bucket_loads = self.loads.current() if self._check_folder() else []
        df = self._revisions(chain(*bucket_loads))
        if delta_loads := [load for loads in bucket_loads for load in loads[1:]]:
            key = F.struct(*self.keys).alias("_key")
            revision = F.col(REVISION)
            latest = (
                self._revisions(delta_loads)
                .filter(revision > 0)
                .groupBy(key)
                .agg(F.max(revision).alias("_newest"))
            )
            joined = _prefiltered_left_join(Lookup(latest, "_key"), df.select("*", key))
            df = joined.filter(revision >= F.coalesce("_newest", F.lit(0)))
        return df.select(*self.schema.names)

    def insert(self, df: DataFrame, *order: ColumnOrName) -> None:
        """Insert the first row by ``order`` for each key that is not already in the table."""
        self.keep_first(df, F.col(REVISION).isNull(), -F.col(REVISION), *order)

    def keep_first(
        self, df: DataFrame, *order: ColumnOrName, bulk: bool = False
    ) -> None:
        """Keep the first row by ``order`` for each key, across both the stored rows and ``df``."""
        self.merge(df, F.min_by(F.struct(*self.values), F.struct(*order)), bulk)

    def merge(self, df: DataFrame, merge_expr: Column, bulk: bool = False) -> None:
        """Merge ``df`` into the table.

        ``merge_expr`` aggregates a key's incoming and stored rows into a struct of the value columns.
        It must be idempotent, like ``min``: duplicate rows and its own earlier output must not change the result.
        ``bulk`` uses a single shuffle and suits narrow rows that are cheap to re-read; see :meth:`fold`.
        """
        if bulk:
            self.fold(
                df, lambda combined, keys: self._changes(combined, keys, merge_expr)
            )
        else:
            self._append_changes(*self._revisions_near(df), df, merge_expr)

    def fold(
        self,
        df: DataFrame,
        diff: Callable[[DataFrame, list[str]], DataFrame],
        unpack: Callable[[DataFrame], DataFrame] = lambda revisions: revisions,
    ) -> None:
        """Merge a large, narrow ``df`` into the table with a single shuffle. ``df`` is scanned several times.

        ``diff`` receives the union of ``df`` and the stored revisions (after ``unpack``, and possibly including
        other keys), plus the grouping columns. It must return only the changed rows, each with its next ``revision``.
        The union is range-partitioned in the table's sort order, so grouping and writing need no further shuffle.
        """
        revisions, buckets = self._revisions_near(df, exact=False)
        layout_cols = self._year | {
            BUCKET: self._bucket(F.col(self.keys[0]), _get_bucket_counts(buckets))
        }
        layout_cols |= {"_month": F.month(self.time)} if self.time else {}
        order = list(dict.fromkeys([*self.partition_by, *layout_cols, *self.keys]))
        combined = df.unionByName(
            unpack(revisions), allowMissingColumns=True
        ).withColumns(layout_cols)
        self._append(
            diff(
                combined.repartitionByRange(estimate_partitions(combined), *order),
                order,
            ),
            buckets,
            arranged=True,
        )

    def recompute(
        self, affected_keys: DataFrame, update: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert the result of ``update(stored)``, for changes that cannot be expressed as a single aggregate.

        ``stored`` contains the current rows that match ``affected_keys``, as for ``near`` in :meth:`read`.
        ``update`` may return rows for keys in either DataFrame.
        """
        revisions, buckets = self._revisions_near(affected_keys)
        stored = self._newest(revisions).select(*self.schema.names)
        recency = F.struct(F.col(REVISION).isNull(), REVISION)
        self._append_changes(
            revisions,
            buckets,
            update(stored),
            F.max_by(F.struct(*self.values), recency),
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert or update the rows of ``df``, which must have one row per key."""
        self.recompute(df, lambda _: df)

    def compact(self) -> None:
        """Compact each bucket into a single load, so that :meth:`read` becomes a plain scan."""
        self._check_folder()
        if loads := [
            load for loads in self.loads.current() if len(loads) > 1 for load in loads
        ]:
            self._merge_loads(loads, max(load.level for load in loads) + 1)

    def compact_into(self, path: str) -> None:
        """Copy the current rows to a new directory, which can be read as plain Parquet or receive further loads."""
        if exists(self.spark, path):
            raise FileExistsError(f"{path} already exists; choose a new folder.")
        snapshot = self.read().withColumn(REVISION, F.lit(0))
        target = KeyedTable(
            self.spark, path, self.schema, self.keys, self.partition_by, self.time
        )
        target._publish(
            snapshot,
            {
                partition: len(buckets)
                for partition, buckets in self.loads.buckets().items()
            },
        )

    def _check_folder(self) -> bool:
        """Return whether the table exists. Raise if the directory contains a different table."""
        metadata = read_text(self.spark, f"{self.path}/_table.json")
        if metadata != self._description and (metadata or self.loads.has_any()):
            raise StoreMismatchError(
                f"{self.path} holds {metadata or 'an older layout'}, not {self._description}."
            )
        return metadata is not None

    def _revisions(self, loads: Iterable[Load]) -> DataFrame:
        internal_cols = [
            name for name in (REVISION, *self._year, BUCKET) if name not in self.keys
        ]
        data_types = dict.fromkeys(self._day, DateType()) | dict.fromkeys(
            internal_cols, IntegerType()
        )
        schema = StructType(
            [*self.schema.fields, *map(StructField, data_types, data_types.values())]
        )
        if not (paths := [escape_glob(load.folder) for load in loads]):
            return self.spark.range(0).select().limit(0).to(schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .drop("load")
        )

    def _newest(self, revisions: DataFrame) -> DataFrame:
        return first_row_per_key(revisions, self.keys, [F.desc(REVISION)])

    def _revisions_near(
        self, df: DataFrame, exact: bool = True
    ) -> tuple[DataFrame, Buckets | None]:
        """Return the stored revisions matching ``df`` and their candidate buckets (None if the table does not exist).

        If ``exact`` is false, the result may include other keys when filtering them out would require a shuffle.
        """
        if not self._check_folder():
            return self._revisions([]), None
        # Keys are nullable, so wrap them in a struct to make the join null-safe.
        join_keys = [key for key in self.keys if key != self.time and key in df.columns]
        join_cols = {
            "_scope": F.struct(*join_keys),
            "_day": truncate_to_day(self.time) if self.time else F.lit(True),
        }
        keys_df = df.withColumns(join_cols | self._year).select(
            *self.loads.partition_by, *join_cols
        )
        key_lookup = Lookup(keys_df.distinct(), *join_cols)
        prunable = [
            name
            for name in join_keys
            if isinstance(self.schema[name].dataType, StringType | IntegralType)
        ]
        range_cols = {name: F.col("_scope")[name] for name in prunable} | {
            "_day": F.col("_day")
        }
        min_max = (
            F.array_compact(F.array(F.min(key), F.max(key))).alias(name)
            for name, key in range_cols.items()
        )
        partition_stats = (
            key_lookup.table.groupBy(self.loads.partition_name())
            .agg(*min_max)
            .collect()
        )
        buckets = self._touched_buckets(
            key_lookup.table, [stats[0] for stats in partition_stats]
        )

        # These filters are redundant with the join, but can be pushed down to skip Parquet row groups.
        stored = self._revisions(chain(*self.loads.current(buckets)))
        for name in prunable:
            if bounds := [bound for stats in partition_stats for bound in stats[name]]:
                stored = stored.filter(
                    F.isnull(name) | F.col(name).between(min(bounds), max(bounds))
                )
        if self.time and partition_stats:
            stored = stored.filter(
                self._on_days(
                    [day for stats in partition_stats for day in stats["_day"]]
                )
            )
        candidates = stored.withColumns(join_cols)
        if exact:
            return (
                key_lookup.join(candidates, "semi", spread_by=None).select(
                    *stored.columns
                ),
                buckets,
            )
        key_hash = F.xxhash64(
            *(
                F.col("_scope")[name].cast(self.schema[name].dataType)
                for name in join_keys
            ),
            "_day",
        )
        hash_lookup = Lookup(key_lookup.table.select(key_hash.alias("_mark")), "_mark")
        return (
            hash_lookup.prefilter(evaluate_once(candidates, _mark=key_hash)).select(
                *stored.columns
            ),
            buckets,
        )

    def _touched_buckets(
        self, keys_df: DataFrame, partitions: Collection[str]
    ) -> Buckets:
        buckets = self.loads.buckets(partitions)
        if all(len(ids) == 1 for ids in buckets.values()):
            return buckets
        bucket = self._bucket(
            F.col("_scope")[self.keys[0]],
            {name: len(ids) for name, ids in buckets.items()},
        )
        return dict(
            keys_df.groupBy(self.loads.partition_name())
            .agg(F.collect_set(bucket))
            .collect()
        )

    def _bucket(self, first_key: Column, counts: Mapping[str, int]) -> Column:
        """Compute each row's bucket ID from the bucket count of its partition, which defaults to one."""
        dtype = self.schema[self.keys[0]].dataType
        key = (
            F.shiftright(first_key.cast(dtype), _RUN_BITS)
            if isinstance(dtype, IntegralType)
            else first_key.cast(dtype)
        )
        count_cases = (
            F.when(
                self.loads.partition_name().isin(
                    [name for name in counts if counts[name] == count]
                ),
                count,
            )
            for count in sorted(set(counts.values()) - {1})
        )
        count = F.coalesce(*count_cases, F.lit(1))
        return count + F.pmod(F.hash(key), count)

    def _on_days(self, days: list[date]) -> Column:
        """Build a predicate for rows whose stored date is null or within that year's min/max range of ``days``."""
        days_by_year = (
            list(group) for _, group in groupby(sorted(days), lambda day: day.year)
        )
        ranges = (
            f"{_KEY_DAY} >= '{dates[0]}'::date AND {_KEY_DAY} <= '{dates[-1]}'::date"
            for dates in days_by_year
        )
        return F.isnull(_KEY_DAY) | F.expr(" OR ".join(ranges))

    def _append_changes(
        self,
        revisions: DataFrame,
        buckets: Buckets | None,
        df: DataFrame,
        merge_expr: Column,
    ) -> None:
        self._append(
            self._changes(
                df.unionByName(revisions, allowMissingColumns=True),
                self.keys,
                merge_expr,
            ),
            buckets,
        )

    def _changes(
        self, combined: DataFrame, keys: Sequence[str], merge_expr: Column
    ) -> DataFrame:
        """Return the next revision of each key that the incoming rows insert or change."""
        merged = combined.groupBy(*keys).agg(
            merge_expr.alias("_new"),
            F.max_by(F.struct(*self.values), REVISION).alias("_old"),
            F.bool_or(F.isnull(REVISION)).alias("_touched"),
            F.coalesce(F.max(REVISION) + 1, F.lit(0)).alias(REVISION),
        )
        is_changed = (F.col(REVISION) == 0) | (
            self._comparable("_new") != self._comparable("_old")
        )
        return merged.filter(F.col("_touched") & is_changed).select(
            *self.keys, "_new.*", REVISION
        )

    def _append(
        self, changes: DataFrame, buckets: Buckets | None, arranged: bool = False
    ) -> None:
        self._publish(
            changes.select(*self.keys, *self.values, REVISION),
            _get_bucket_counts(buckets),
            arranged=arranged,
        )
        self._add_buckets(self._merge_full_levels(buckets))

    def _merge_full_levels(self, buckets: Buckets | None) -> list[list[Load]]:
        """Compact each level with at least ``LOADS_PER_MERGE`` loads, lowest first, and return the remaining loads.

        An interruption only defers the compaction.
        """
        while True:
            bucket_loads = self.loads.current(buckets)
            full_levels = [
                (older.level, loads)
                for loads in bucket_loads
                for older, newer in zip(loads, loads[LOADS_PER_MERGE - 1 :])
                if older.level == newer.level
            ]
            if not full_levels:
                return bucket_loads
            lowest = min(level for level, _ in full_levels)
            to_merge = {
                load
                for level, loads in full_levels
                if level == lowest
                for load in loads
                if load.level <= lowest
            }
            self._merge_loads(to_merge, lowest + 1)

    def _add_buckets(self, bucket_loads: list[list[Load]]) -> None:
        """Rebucket partitions whose buckets are too large on average. A single hot key does not trigger this."""
        oversized = {
            loads[0].partition
            for loads in bucket_loads
            if self.loads.size(loads) > BUCKET_BYTES
        }
        loads_by_partition = defaultdict(list)
        for load in chain(*self.loads.current(self.loads.buckets(oversized))):
            loads_by_partition[load.partition].append(load)
        counts = {
            partition: 1 << (2 * size // BUCKET_BYTES).bit_length()
            for partition, loads in loads_by_partition.items()
            if (size := self.loads.size(loads)) > loads[0].n_buckets * BUCKET_BYTES
        }
        if to_rewrite := [
            load for partition in counts for load in loads_by_partition[partition]
        ]:
            self._publish(
                self._newest(self._revisions(to_rewrite)),
                counts,
                max(load.level for load in to_rewrite) + 1,
            )

    def _merge_loads(self, loads: Collection[Load], level: int) -> None:
        self._publish(
            self._newest(self._revisions(loads)),
            {load.partition: load.n_buckets for load in loads},
            level,
        )

    def _publish(
        self,
        df: DataFrame,
        counts: Mapping[str, int],
        level: int = 0,
        arranged: bool = False,
    ) -> None:
        """Write a load with ``counts`` buckets per partition, sorted to allow data skipping by both time and key."""
        if not self._check_folder():
            write_text_atomic(self.spark, f"{self.path}/_table.json", self._description)
        bucketed = df.withColumns(
            self._year | self._day | {BUCKET: self._bucket(F.col(self.keys[0]), counts)}
        )
        self.loads.publish(
            bucketed,
            [F.month(self.time), *self.keys] if self.time else self.keys,
            level,
            arranged,
        )

    def _comparable(self, struct_col: str) -> Column:
        """Return the value struct with maps converted to entry arrays, since Spark cannot compare maps for equality."""
        fields = (
            (
                f"map_entries({struct_col}.{name}) AS {name}"
                if isinstance(self.schema[name].dataType, MapType)
                else f"{struct_col}.{name}"
            )
            for name in self.values
        )
        return F.expr(f"struct({', '.join(fields)})")


def _get_bucket_counts(buckets: Buckets | None) -> dict[str, int]:
    return {
        partition: n_buckets_with(min(bucket_ids))
        for partition, bucket_ids in (buckets or {}).items()
    }


def _prefiltered_left_join(lookup: Lookup, df: DataFrame) -> DataFrame:
    """Left join ``df`` to ``lookup``. For a large lookup, a Bloom filter limits the shuffle to rows that may match."""
    if lookup.is_small:
        return lookup.join(df, "left", spread_by=None)
    key_hash = F.xxhash64(*lookup.on)
    may_match = might_contain(
        lookup.table.select(key_hash.alias("_mark")), ["_mark"], lookup.table.count()
    )
    hashed = evaluate_once(df, _mark=key_hash)
    joined = lookup.join(hashed.filter(may_match), "left", spread_by=None)
    return joined.unionByName(hashed.filter(~may_match), allowMissingColumns=True).drop(
        "_mark"
    )
