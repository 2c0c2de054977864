"""High-level client for station search, metadata and downloads, for notebooks and scripts without request tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.operators.boxes import inside_box
from tideway.operators.download import Download, fetch_records
from tideway.operators.search import (
    FAILURE_SCHEMA,
    SearchResult,
    warn_or_raise,
    read_catalog,
    search_boxes,
    get_station_failures,
)
from tideway.operators.stations import open_stations
from tideway.sources.output import Output
from tideway.sources.products import build_default_product_rules
from tideway.sources.transport import Transport
from tideway.stores.cache import DownloadCache

# A station ID, a sequence of IDs, or a DataFrame with a station_id column, such as a search result.
Stations = str | int | Sequence[str | int] | DataFrame


class Client:
    """Searches for stations, loads their metadata and downloads their time series through ``transport``.

    In ``strict`` mode (the default), any failure raises an exception. Disable it when querying thousands of
    stations, where some failures are expected. The client then warns instead: ``failures`` holds the failures
    of the latest search or metadata load, and each download has its own reports. If ``cache`` is set to a
    directory, a period is only refetched if it was less than ``settle_days`` old when it was fetched;
    see :class:`DownloadCache`.
    """

    def __init__(
        self,
        spark: SparkSession,
        transport: Transport,
        strict: bool = True,
        cache: str | None = None,
        settle_days: int | None = 1,
    ):
        self.spark = spark
        self.transport = transport
        self.strict = strict
        self.failures = spark.createDataFrame([], FAILURE_SCHEMA)
        download_cache = cache and DownloadCache(
            Output(spark, cache), settle_days, trim=True
        )
        self._fetch = download_cache.fetch_records if download_cache else fetch_records

    def stations_in_bbox(
        self, lat_coords: Sequence[float], lon_coords: Sequence[float]
    ) -> DataFrame:
        """The catalog entries strictly between two latitudes and two longitudes."""
        bbox_filter = inside_box(lat_coords, lon_coords)
        catalog, self.failures = read_catalog(self.transport)
        warn_or_raise(self.failures, self.strict)
        return catalog.filter(bbox_filter)

    def search(self, boxes: DataFrame, units: str = "metric") -> SearchResult:
        """Find the stations in each bounding box and load their metadata.

        ``boxes`` must have the columns ``box_id``, ``lat_coords`` and ``lon_coords``.
        """
        result = search_boxes(boxes, self.transport, units)
        self.failures = result.failures
        warn_or_raise(self.failures, self.strict)
        return result

    def open_stations(self, stations: Stations, units: str = "metric") -> DataFrame:
        """Return one profile per station with its description, type-specific fields and inventory, if available.

        ``lengths`` lists the station's heights and depths in ``units``. If ``stations`` is a DataFrame with a
        ``units`` column, each row's value is used instead.
        """
        metadata = open_stations(self._table(stations), self.transport, units)
        self.failures = get_station_failures(metadata)
        warn_or_raise(self.failures, self.strict)
        length_struct = F.struct(
            "section", "pos", "field_name", "name", "units", "value"
        )
        lengths = metadata.lengths.groupBy("station_id").agg(
            F.sort_array(F.collect_list(length_struct)).alias("lengths")
        )
        return metadata.profiles.join(lengths, "station_id", "left")

    def get_data(
        self,
        stations: Stations,
        begin_date: str,
        end_date: str,
        product: str,
        *,
        datum: str | None = None,
        bin_num: int | None = None,
        interval: str | int | None = None,
        units: str | None = "metric",
        time_zone: str | None = "gmt",
    ) -> Download:
        """Download data for each station using the same request parameters.

        The result's ``wide_series`` has one typed column per field, and its reports and errors identify the
        station. For monthly means, ``t`` is the start of the month.
        """
        string_params = {
            "begin_date": begin_date,
            "end_date": end_date,
            "product": product,
            "datum": datum,
            "interval_code": interval,
            "units": units,
            "time_zone": time_zone,
        }
        station_ids = self._table(stations).select("station_id").distinct()
        requests = station_ids.select(
            F.monotonically_increasing_id().alias("request_id"),
            "station_id",
            F.lit(bin_num).cast("int").alias("bin_num"),
            *(
                F.lit(value).cast("string").alias(name)
                for name, value in string_params.items()
            ),
        )
        rules = build_default_product_rules(self.spark)
        download = Download(
            requests,
            rules,
            self.transport,
            self.strict,
            month_starts=True,
            fetch=self._fetch,
        )
        if self.strict:
            download.raise_for_status()
        return download

    def _table(self, stations: Stations) -> DataFrame:
        if isinstance(stations, str | int):
            stations = [stations]
        if not isinstance(stations, DataFrame):
            stations = self.spark.createDataFrame(
                [(str(station),) for station in stations], "station_id string"
            )
        return stations.filter(F.isnotnull("station_id"))
