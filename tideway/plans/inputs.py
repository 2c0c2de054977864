"""Input tables of a data directory, and the derived views that most jobs start from."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.operators.answers import fetch_classified_responses, fetch_outcomes
from tideway.operators.catalog import get_latest_listings, station_catalog
from tideway.operators.documents import get_latest_documents
from tideway.operators.requests import validate_requests
from tideway.operators.series import ALREADY_DEDUPLICATED
from tideway.operators.serving import RequestDispatcher
from tideway.patterns.lookup import Lookup
from tideway.sources.files import exists
from tideway.sources.output import Output
from tideway.sources.tables import read_table
from tideway.sources.transport import ReplayTransport, Transport
from tideway.stores.downloads import SeriesArchive
from tideway.stores.readings import ReadingArchive
from tideway.stores.stations import DocumentStore

STORES_SETTING = "spark.tideway.stores"


@dataclass(frozen=True)
class Inputs:
    """Lazy DataFrames over ``data_dir``. Service calls use ``transport`` if given, or are replayed from the logs.

    ``stores`` (default: the ``spark.tideway.stores`` setting) is an output directory maintained by
    ``refresh_station_documents`` and ``stream_archive_readings``. Their tables are read when present, to avoid
    parsing the metadata log or deduplicating the readings again. If its archive was written
    by ``archive_series`` instead, the fetched series are appended to ``readings``.
    """

    spark: SparkSession
    data_dir: str
    transport: Transport | None = None
    stores: str | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def service(self) -> Transport:
        return self.transport or ReplayTransport(self.spark, self.data_dir)

    @cached_property
    def readings(self) -> DataFrame:
        raw_readings = self.table("readings")
        return (
            raw_readings.unionByName(self._fetched.as_readings())
            if self._fetched
            else raw_readings
        )

    @cached_property
    def first_readings(self) -> DataFrame:
        """Readings for jobs that need only the first delivery per series and time. May still contain duplicates."""
        stores = None if self._fetched else self._stores_with("archive")
        return (
            ReadingArchive(stores).read().withColumn(ALREADY_DEDUPLICATED, F.lit(True))
            if stores
            else self.readings
        )

    @cached_property
    def checked_requests(self) -> DataFrame:
        return validate_requests(
            self.table("data_requests"), self.table("product_rules")
        )

    @cached_property
    def valid_requests(self) -> DataFrame:
        return self.checked_requests.filter("is_valid")

    @cached_property
    def answers(self) -> DataFrame:
        """The classified final response for each block of the valid requests."""
        return fetch_classified_responses(self.valid_requests, self.service)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Same as ``answers`` but without the response bodies, which reports do not need."""
        return fetch_outcomes(self.valid_requests, self.service)

    @cached_property
    def documents(self) -> DataFrame:
        stores = self._stores_with("documents")
        return (
            DocumentStore(stores).read()
            if stores
            else get_latest_documents(self.table("metadata_responses"))
        )

    def documents_for(self, requests: DataFrame) -> DataFrame:
        """Return ``documents`` for at least the stations in ``requests``, without parsing all the others."""
        if self._stores_with("documents"):
            return self.documents
        station_lookup = Lookup(requests.select("station_id").distinct(), "station_id")
        return get_latest_documents(
            station_lookup.prefilter(self.table("metadata_responses"))
        )

    @cached_property
    def catalog(self) -> DataFrame:
        return station_catalog(get_latest_listings(self.service.catalog()))

    def stored_requests(self, valid_requests: DataFrame) -> RequestDispatcher:
        """Build a dispatcher that serves valid requests for any product from ``readings``."""
        reference_tables = map(
            self.table, ("zone_names", "unit_factors", "tide_arguments")
        )
        return RequestDispatcher(valid_requests, self.documents, *reference_tables)

    @cached_property
    def _fetched(self) -> SeriesArchive | None:
        stores = self._stores_with("archive")
        return (
            store
            if stores and (store := SeriesArchive(stores)).archive.is_stored()
            else None
        )

    def _stores_with(self, table: str) -> Output | None:
        stores_dir = self.stores or self.spark.conf.get(STORES_SETTING, None)
        return (
            Output(self.spark, stores_dir)
            if stores_dir and exists(self.spark, f"{stores_dir}/{table}")
            else None
        )
