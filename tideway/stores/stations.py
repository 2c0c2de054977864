"""Station metadata stores that tolerate failed and out-of-order refreshes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.operators import catalog, documents
from tideway.operators.responses import failed_answers, is_ok
from tideway.patterns.ordered import first_row_per_key
from tideway.patterns.staging import checkpoint, run_concurrently
from tideway.sources.keyed_table import KeyedTable
from tideway.sources.output import Output
from tideway.sources.transport import Transport
from tideway.sources.waves import NOT_BEFORE

_RESPONSE_SCHEMA = (
    "response_id bigint, fetched_at timestamp_ntz, status int, outcome string"
)


class _LatestValidResponseStore:
    """The latest valid response per key, plus a quarantine table of all failed responses."""

    def __init__(
        self, output: Output, name: str, key: str, key_type: str, content: str
    ):
        self.key = key
        response_schema = f"{key} {key_type}, {_RESPONSE_SCHEMA}"
        quarantine_schema = f"{response_schema}, reason string, body string"
        self.good = KeyedTable(
            output.spark, output.path(name), f"{response_schema}, {content}", [key]
        )
        self.failed = KeyedTable(
            output.spark,
            output.path(f"{name}_quarantine"),
            quarantine_schema,
            [key, "response_id"],
        )

    def load(self, parsed: DataFrame) -> None:
        run_concurrently(
            parsed.sparkSession,
            [
                lambda: self.good.keep_first(
                    parsed.filter(is_ok()), F.bitwise_not("response_id")
                ),
                lambda: self.failed.insert(failed_answers(parsed, self.key)),
            ],
        )


class DocumentStore:
    """The latest valid document per station, as typed columns with the raw JSON in ``body``."""

    def __init__(self, output: Output):
        fields_schema = ", ".join(
            f"{name} {data_type}" for name, _, data_type in documents.DOCUMENT_FIELDS
        )
        content_schema = (
            f"kind string, keys array<string>, {fields_schema}, body string"
        )
        self.answers = _LatestValidResponseStore(
            output, "documents", "station_id", "string", content_schema
        )

    def load(self, responses: DataFrame) -> None:
        self.answers.load(documents.parse_documents(responses))

    def read(self, stations: DataFrame | None = None) -> DataFrame:
        """Return the documents in the schema that station operators expect. If given, only ``stations`` are read."""
        return self.answers.good.read(
            None if stations is None else stations.select("station_id")
        )

    def report(self) -> DataFrame:
        """Return one row per station ever loaded, including those without a document."""
        return documents.build_document_report(self.read(), self.answers.failed.read())


class CatalogStore:
    """The latest valid station list per area. Each list is stored as one row, so a refresh replaces it entirely."""

    def __init__(self, output: Output):
        self.answers = _LatestValidResponseStore(
            output, "catalog", "area_id", "bigint", f"entries {catalog.ENTRIES_SCHEMA}"
        )

    def load(self, responses: DataFrame) -> None:
        self.answers.load(catalog.parse_listings(responses))

    def read(self) -> DataFrame:
        return catalog.station_catalog(self.answers.good.read())


class StationRefresher:
    """Incrementally refreshes the documents of all catalog stations with as few calls as possible.

    The catalog costs one call per area and documents one per station, so a station is fetched only if it has a
    ``reason``. The first match applies: it is ``new``, its last call ``failed``, its name or position in the
    catalog has ``changed``, or its document has ``expired``. A station deferred by the service
    waits for its retry time, even across runs, without blocking the waves of the other stations.
    """

    _LISTED = ("name", "lat", "lon")

    def __init__(self, output: Output):
        self.catalog = CatalogStore(output)
        self.documents = DocumentStore(output)
        # Track seen catalog entries, or a station whose entry never matches its document would be refetched every run.
        seen_schema = (
            "station_id string, listed struct<name string, lat double, lon double>"
        )
        self.entries_seen = KeyedTable(
            output.spark, output.path("entries_seen"), seen_schema, ["station_id"]
        )
        deferred_schema = f"station_id string, {NOT_BEFORE} timestamp_ntz"
        self.put_off = KeyedTable(
            output.spark,
            output.path("put_off_stations"),
            deferred_schema,
            ["station_id"],
        )

    def plan(self, fresh_since: Column) -> DataFrame:
        """Return each catalog station with its refresh ``reason``, if any, using its first entry in its latest list."""
        entries = self.catalog.read().filter(F.isnotnull("station_id"))
        attributes = F.struct(*self._LISTED)
        stations = first_row_per_key(
            entries, ["station_id"], [F.desc("response_id"), "pos"]
        )
        stations = checkpoint(stations.select("station_id", attributes.alias("listed")))
        previous_id = F.col("response_id").alias("previous_response_id")
        stored_documents = self.documents.read().select(
            "station_id", previous_id, "fetched_at", attributes.alias("described")
        )
        latest_failures = (
            self.documents.answers.failed.read()
            .groupBy("station_id")
            .agg(F.max("response_id").alias("failed_id"))
        )
        seen_entries = self.entries_seen.read().withColumnRenamed("listed", "seen")
        reason = (
            F.when(
                F.isnull("previous_response_id"),
                F.when(F.isnull("failed_id"), "new").otherwise("failed"),
            )
            .when(F.col("failed_id") > F.col("previous_response_id"), "failed")
            .when(F.col("listed") != F.coalesce("seen", "described"), "changed")
            .when(F.col("fetched_at") < fresh_since, "expired")
        )
        for state_df in (
            stored_documents,
            latest_failures,
            seen_entries,
            self.put_off.read(),
        ):
            stations = stations.join(state_df, "station_id", "left")
        return stations.select(
            "station_id",
            reason.alias("reason"),
            "previous_response_id",
            "listed",
            NOT_BEFORE,
        )

    def load(self, transport: Transport, fresh_since: Column) -> DataFrame:
        """Fetch the catalog, then the documents due for a refresh. Each wave is persisted before the next starts.

        Returns the :meth:`plan` with the ``response_id`` of each station's document, an ``is_refreshed`` flag
        and, for stations that are still due, the latest ``not_before`` retry time. If a call fails, the area's
        previous list or the station's previous document is retained.
        """
        self.catalog.load(transport.catalog())
        plan = checkpoint(self.plan(fresh_since))
        is_due = F.isnotnull("reason")
        for responses in transport.metadata_in_waves(
            plan.filter(is_due).drop("reason")
        ):
            self._keep(responses)
        report = self._compared(plan.drop("listed", NOT_BEFORE), self.documents.read())
        retry_time = F.when(is_due & ~F.col("is_refreshed"), F.col(NOT_BEFORE))
        return report.join(self.put_off.read(), "station_id", "left").withColumn(
            NOT_BEFORE, retry_time
        )

    def _keep(self, responses: DataFrame) -> None:
        """Persist documents before marking their entries as seen, so an interruption cannot cause a missed change."""
        deferred = responses.filter(F.isnotnull(NOT_BEFORE)).select(
            *self.put_off.schema.names
        )
        if not deferred.isEmpty():
            self.put_off.merge(deferred, F.struct(F.max(NOT_BEFORE).alias(NOT_BEFORE)))
        self.documents.load(responses)
        requested = checkpoint(
            responses.select("station_id", "previous_response_id", "listed").distinct()
        )
        refreshed = self._compared(requested, self.documents.read(requested)).filter(
            "is_refreshed"
        )
        self.entries_seen.upsert(checkpoint(refreshed.select("station_id", "listed")))

    @staticmethod
    def _compared(plan: DataFrame, stored_documents: DataFrame) -> DataFrame:
        joined = plan.join(
            stored_documents.select("station_id", "response_id"), "station_id", "left"
        )
        return joined.withColumn(
            "is_refreshed",
            ~F.col("response_id").eqNullSafe(F.col("previous_response_id")),
        )


class HistoryStore:
    """Version history (SCD Type 2) of each station's name, position and state.

    The tracked fields of every valid response are also stored, so that a late-arriving refresh is
    still inserted at the correct point in the history.
    """

    def __init__(self, output: Output):
        tracked_schema = "name string, lat double, lon double, state string"
        self.sightings = KeyedTable(
            output.spark,
            output.path("sightings"),
            f"station_id string, response_id bigint, fetched_at timestamp_ntz, {tracked_schema}",
            ["station_id", "response_id"],
        )
        self.versions = KeyedTable(
            output.spark,
            output.path("history"),
            f"""station_id string, version_no int, {tracked_schema}, valid_from timestamp_ntz, valid_to timestamp_ntz,
                n_documents bigint""",
            ["station_id", "version_no"],
        )

    def load(self, responses: DataFrame) -> None:
        """Rebuild the versions of the refreshed stations, and upsert those that are new or changed."""
        snapshots = checkpoint(
            documents.parse_documents(responses)
            .filter(is_ok())
            .select(*self.sightings.schema.names)
        )
        self.sightings.insert(snapshots)
        self.versions.upsert(
            documents.build_station_versions(
                self.sightings.read(near=snapshots.select("station_id"))
            )
        )

    def read(self) -> DataFrame:
        return self.versions.read()
