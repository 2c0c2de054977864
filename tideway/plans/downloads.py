"""Jobs that download time series for a table of requests.

Jobs call the service when given a ``transport``; by default they replay the calls logged in ``data_dir``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.functions.times import timestamp
from tideway.operators import (
    answers,
    cached_download,
    field_types,
    flattening,
    open_gaps,
    records,
)
from tideway.operators.boxes import inside_box
from tideway.operators.documents import get_latest_documents
from tideway.operators.download import STATION_PRODUCT_KEY, Download, fetch_records
from tideway.operators.requests import (
    normalize_arguments,
    rejected_requests,
    split_ranges,
)
from tideway.operators.series import READING_KEY, normalize_readings
from tideway.operators.sharing import LEADER_KEY, with_leaders
from tideway.patterns.lookup import Lookup
from tideway.patterns.staging import checkpoint
from tideway.plans.defaults import FIRST_LOAD_UNTIL, LAT_COORDS, LON_COORDS
from tideway.plans.inputs import Inputs
from tideway.sources.live import HttpTransport
from tideway.sources.output import Output, compact_report, stage
from tideway.sources.transport import BLOCK_KEY, ReplayTransport, Transport
from tideway.stores.cache import DownloadCache
from tideway.stores.downloads import ResumableDownload, SeriesArchive


def get_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transport: Transport | None = None,
    strict: bool = False,
) -> DataFrame:
    """Download all requests as typed series, with one row per request, time and field from the successful blocks.

    Writes ``series``, ``missing_blocks``, ``request_status``, ``rejected_requests`` and
    ``untimed_records``. With ``strict``, an invalid request raises before anything is fetched, a failed
    or empty request raises after the tables are written, and a request with gaps emits a warning.
    """
    inputs = Inputs(spark, data_dir, transport)
    out = Output(spark, output).without("series")
    download = Download(
        inputs.table("data_requests"),
        inputs.table("product_rules"),
        inputs.service,
        strict,
    )
    series = _write_download(out, download, download.series)
    if strict:
        download.raise_for_status()
    return series


def reuse_downloads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transport: Transport | None = None,
    cache: str | None = None,
    first_run_until: str = FIRST_LOAD_UNTIL,
    settle_days: int | None = None,
    trim: bool = False,
) -> DataFrame:
    """Serve requests from the download cache, fetching and caching only the blocks it does not cover.

    Maintains ``fetched_records``, ``fetched_periods`` and ``put_off_calls`` in the ``cache`` directory (default:
    ``output``) and writes the same tables as ``get_data``. In replay mode, the cache is first populated with the
    requests submitted before ``first_run_until``. With ``settle_days``, data from that many days before a call
    onward is not cached. With ``trim``, each call skips the cached ranges at the start and end of its block.
    """
    inputs = Inputs(spark, data_dir, transport)
    out = Output(spark, output).without("series")
    cache_output = Output(spark, cache or out.folder)
    if transport is None:
        DownloadCache(cache_output, settle_days).load(
            _get_blocks_submitted_before(inputs, first_run_until), inputs.service
        )
    return _download_with_cache(
        DownloadCache(cache_output, settle_days, trim), inputs, out
    )


def shared_downloads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transport: Transport | None = None,
    cache: str | None = None,
    settle_days: int | None = None,
    trim: bool = False,
) -> DataFrame:
    """Download all requests, sharing one call among blocks that duplicate it or fall within its range.

    The leader blocks (see ``shared_calls``) are fetched first. Their followers are then served from the cache as
    ``stored``, or fetched separately if the cache still has a gap. Options and tables match ``reuse_downloads``.
    """
    inputs = Inputs(spark, data_dir, transport)
    out = Output(spark, output).without("series")
    download_cache = DownloadCache(
        Output(spark, cache or out.folder), settle_days, trim, share=True
    )
    return _download_with_cache(download_cache, inputs, out)


def shared_calls(
    spark: SparkSession, data_dir: str, cache: str | None = None
) -> DataFrame:
    """Map each requested block to the leader block whose call covers it, without calling the service.

    Blocks with ``is_leader`` need their own call. If ``cache`` (read-only) is given, cached blocks are excluded.
    """
    blocks = split_ranges(checkpoint(Inputs(spark, data_dir).valid_requests))
    if cache:
        blocks = DownloadCache(Output(spark, cache)).plan(blocks).filter("NOT covered")
    return with_leaders(blocks).select(
        *BLOCK_KEY,
        *STATION_PRODUCT_KEY,
        "block_begin",
        "block_end",
        *LEADER_KEY,
        "is_leader",
    )


def fetched_periods(
    spark: SparkSession, data_dir: str, cache: str | None = None
) -> DataFrame:
    """List the contiguous periods covered by the download cache, with their record counts.

    A period with no records means the service has no data for it. ``cache`` is a directory as in
    ``reuse_downloads`` and is not modified. If omitted, all requests are first replayed into a new cache.
    """
    inputs = Inputs(spark, data_dir)
    download_cache = DownloadCache(Output(spark, cache))
    if cache is None:
        download_cache.load(split_ranges(inputs.valid_requests), inputs.service)
    return download_cache.contents()


def uncovered_periods(
    spark: SparkSession,
    data_dir: str,
    cache: str | None = None,
    first_run_until: str = FIRST_LOAD_UNTIL,
) -> DataFrame:
    """List the exact periods of each requested block that the download cache does not cover yet.

    A gap shares its endpoints with the adjacent cached periods. ``cache`` is not modified. If omitted, the
    requests submitted before ``first_run_until`` are first replayed into a new cache.
    """
    inputs = Inputs(spark, data_dir)
    return _populate_cache(inputs, cache, first_run_until).gaps(
        split_ranges(inputs.valid_requests)
    )


def pending_calls(
    spark: SparkSession,
    data_dir: str,
    cache: str | None = None,
    calls_per_wave: int = HttpTransport.calls_per_wave,
    first_run_until: str = FIRST_LOAD_UNTIL,
    trim: bool = False,
) -> DataFrame:
    """List the calls that the next ``reuse_downloads`` run would make, as a dry run.

    Each call has either a batch number (``wave``) or the earliest time the service allows it. ``cache`` is not
    modified. If omitted, the requests submitted before ``first_run_until`` are first replayed into a new cache.
    """
    inputs = Inputs(spark, data_dir)
    download_cache = _populate_cache(inputs, cache, first_run_until, trim)
    return download_cache.pending(split_ranges(inputs.valid_requests), calls_per_wave)


def _download_with_cache(
    download_cache: DownloadCache, inputs: Inputs, out: Output
) -> DataFrame:
    requests = inputs.table("data_requests")
    rules = inputs.table("product_rules")
    download = Download(
        requests, rules, inputs.service, fetch=download_cache.fetch_records
    )
    columns = ["request_id", "t", "origin", "source_request_id"]
    series = _write_download(
        out,
        download,
        records.dedup_first(download.records).select(
            *columns, *STATION_PRODUCT_KEY, "fields"
        ),
    )
    return series.select(
        *columns, records.number_field("v"), *map(records.text_field, ("f", "q"))
    )


def _populate_cache(
    inputs: Inputs, cache: str | None, until: str, trim: bool = False
) -> DownloadCache:
    download_cache = DownloadCache(Output(inputs.spark, cache), trim=trim)
    if cache is None:
        download_cache.load(_get_blocks_submitted_before(inputs, until), inputs.service)
    return download_cache


def _get_blocks_submitted_before(inputs: Inputs, until: str) -> DataFrame:
    return split_ranges(
        inputs.valid_requests.filter(F.col("submitted_at") < timestamp(until))
    )


def _write_download(out: Output, download: Download, series: DataFrame) -> DataFrame:
    written = out.write_all(
        series=series,
        missing_blocks=compact_report(download.missing_blocks),
        request_status=download.status,
        rejected_requests=download.rejected_requests,
        untimed_records=compact_report(download.untimed_records),
    )
    return written["series"]


def cached_get_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transport: Transport | None = None,
    cache: str | None = None,
    settle_days: int | None = None,
) -> DataFrame:
    """Serve requests from stored data, fetching only the blocks it does not fully cover.

    Requests for ``datums`` are excluded because they are not time series. Writes ``blocks_to_fetch`` before any
    call, then ``series``, ``missing_blocks``, ``request_status``, ``rejected_requests`` and
    ``untimed_records``. With ``cache`` and ``settle_days`` (see ``reuse_downloads``), fetched data is treated
    as stored in later runs, which then retry only the failed blocks.
    """
    inputs = Inputs(spark, data_dir, transport)
    out = Output(spark, output).without("series")
    checked_requests = checkpoint(
        inputs.checked_requests.filter("NOT (is_valid AND product = 'datums')")
    )
    valid_requests = checked_requests.filter("is_valid")
    stored = stage(
        cached_download.assign_to_blocks(
            inputs.stored_requests(valid_requests).answers(inputs.readings),
            valid_requests,
        )
    )
    plan = checkpoint(cached_download.plan_blocks(valid_requests, stored))
    if cache:
        download_cache = DownloadCache(Output(spark, cache), settle_days)
        uncached = download_cache.plan(plan.filter("NOT cached"))
        out.write("blocks_to_fetch", uncached.filter("NOT covered"))
        outcomes, fetched_records = download_cache.fetch_records(
            uncached, inputs.service
        )
    else:
        outcomes, fetched_records = fetch_records(
            out.write("blocks_to_fetch", plan.filter("NOT cached")), inputs.service
        )
    fetched_records = records.with_month_starts(fetched_records)
    written = out.write_all(
        series=cached_download.merge_cached_and_fetched(plan, stored, fetched_records),
        missing_blocks=compact_report(
            answers.missing_blocks(outcomes, *STATION_PRODUCT_KEY)
        ),
        request_status=cached_download.summarize_cached_status(
            checked_requests, plan, outcomes
        ),
        rejected_requests=rejected_requests(checked_requests),
        untimed_records=compact_report(
            records.untimed_records(fetched_records, *STATION_PRODUCT_KEY)
        ),
    )
    return written["series"].select(
        "request_id", "t", *STATION_PRODUCT_KEY, "origin", "v"
    )


def bbox_water_levels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transport: Transport | None = None,
    lat_coords: Sequence[float] = LAT_COORDS,
    lon_coords: Sequence[float] = LON_COORDS,
) -> DataFrame:
    """Fetch metadata and the requested water levels for the stations in a bounding box.

    Nothing is fetched for other stations. Writes ``water_levels`` and ``missing_blocks``.
    """
    in_bbox = inside_box(lat_coords, lon_coords)
    out = Output(spark, output).without("water_levels")
    inputs = Inputs(
        spark, data_dir, transport or ReplayTransport(spark, data_dir, selective=True)
    )
    stations = inputs.catalog.filter(in_bbox & F.isnotnull("station_id"))
    name_lookup = Lookup(
        get_latest_documents(inputs.service.metadata(stations)).select(
            "station_id", "name"
        ),
        "station_id",
    )
    level_requests = name_lookup.join(
        inputs.valid_requests.filter(F.col("product") == "water_level"),
        spread_by="request_id",
    )
    responses = checkpoint(
        answers.fetch_classified_responses(level_requests, inputs.service)
    )
    levels = records.extract_records(normalize_arguments(responses)).select(
        *("request_id", "t", "station_id", "name", "datum", "units", "time_zone"),
        *map(records.number_field, ("v", "s")),
        *map(records.text_field, ("f", "q")),
        *records.ARRIVAL_ORDER,
    )
    written = out.write_all(
        water_levels=records.dedup_first(levels).drop(*records.ARRIVAL_ORDER),
        missing_blocks=answers.missing_blocks(responses),
    )
    return written["water_levels"]


def fetch_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Fetch every block under the retry policy, recording failures as ordinary rows. Writes ``answers``."""
    inputs = Inputs(spark, data_dir, transport)
    out = Output(spark, output).without("answers")
    responses = inputs.service.series(split_ranges(inputs.valid_requests))
    columns = [*answers.ATTEMPT_KEY, "status", "reason", "body", "wait_seconds"]
    return out.write("answers", responses.select(*columns, "fetched_at")).select(
        *columns
    )


def missing_blocks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Report the periods that could not be fetched, so consumers do not unknowingly average across gaps.

    Writes ``missing_blocks``.
    """
    inputs = Inputs(spark, data_dir, transport)
    out = Output(spark, output).without("missing_blocks")
    return out.write("missing_blocks", answers.missing_blocks(inputs.outcomes))


def request_status(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Classify each request as invalid, failed, empty, partial or ok. Writes ``request_status``."""
    inputs = Inputs(spark, data_dir, transport)
    out = Output(spark, output).without("request_status")
    return out.write(
        "request_status",
        answers.request_status(inputs.checked_requests, inputs.outcomes),
    )


def station_gap_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each station's failed periods that no other request covered, along with the station name.

    Writes ``station_gaps``.
    """
    inputs = Inputs(spark, data_dir)
    return Output(spark, output).write(
        "station_gaps",
        open_gaps.build_station_gap_report(inputs.outcomes, inputs.documents),
    )


def refetch_plan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build new requests for the retryable gaps. Writes ``refetch_requests``."""
    return Output(spark, output).write(
        "refetch_requests", answers.refetch_plan(Inputs(spark, data_dir).outcomes)
    )


def resume_get_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transport: Transport | None = None,
    stop_at: str = FIRST_LOAD_UNTIL,
) -> DataFrame:
    """Start or resume the download in ``output``, and report per request what was reused and what was fetched.

    In replay mode, first stores the responses logged up to ``stop_at`` and then resumes from there. Maintains
    ``answers`` and ``series``; see :class:`ResumableDownload`.
    """
    inputs = Inputs(spark, data_dir, transport)
    out = Output(spark, output)
    valid_requests = checkpoint(inputs.valid_requests)
    if transport is None:
        ResumableDownload(out).load(
            valid_requests, ReplayTransport(spark, data_dir, until=stop_at)
        )
    download = ResumableDownload(out)
    return download.report(download.load(valid_requests, inputs.service))


def archive_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transport: Transport | None = None,
    first_load_until: str = FIRST_LOAD_UNTIL,
) -> DataFrame:
    """Archive the series for requests submitted before ``first_load_until``, then for all requests.

    Maintains ``archive``. Local-time series cannot be archived and are stored in ``local_time_series`` instead.
    """
    fetched_records = records.extract_records(
        checkpoint(records.decode_bodies(Inputs(spark, data_dir, transport).answers))
    )
    archive = SeriesArchive(Output(spark, output))
    archive.load(
        fetched_records.filter(F.col("submitted_at") < timestamp(first_load_until))
    )
    archive.load(fetched_records)
    return archive.read().select(*READING_KEY, "request_id", "v", "f", "q")


def infer_field_types(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schemas: Mapping[str, Mapping[str, str]] | None = None,
    max_columns: int | None = None,
) -> DataFrame:
    """Infer a common type for all fetched values of each product and field.

    Writes ``records``, ``field_types`` and one typed table per product under ``typed``.
    ``schemas`` overrides the inferred columns for selected products, e.g. ``{"wind": {"s": "double"}}``.
    ``max_columns`` limits the columns to each product's most frequent fields. Fields excluded by either option
    are still typed, and are stored in the variant column ``other_fields``.
    """
    out = Output(spark, output)
    fetched_records = records.extract_records(Inputs(spark, data_dir).answers)
    stored_records = out.write(
        "records",
        fetched_records.select(*BLOCK_KEY, "pos", "t", "fields", "product"),
        "product",
    )
    types = out.write(
        "field_types", field_types.infer_field_types(stored_records, "product")
    )
    typed_tables = field_types.build_typed_tables(
        stored_records, types, schemas or {}, max_columns
    )
    out.write_all(
        **{f"typed/{product}": table for product, table in typed_tables.items()}
    )
    return types


def series_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of each fetched series in arrival order, with its total row count."""
    head = records.series_head(dedup_first(spark, data_dir), n)
    return head.select(
        "request_id", "row_no", *records.ARRIVAL_ORDER, "t", "v_text", "n_rows"
    )


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the rows of each fetched series in arrival order."""
    return records.order_series(dedup_first(spark, data_dir))


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records by request and time, keeping the first to arrive with its raw value."""
    flagged_records = records.explode_with_dedup_status(
        records.decode_bodies(Inputs(spark, data_dir).answers)
    )
    raw_value = F.col("fields.v").alias("v_text")
    return records.dedup_first(
        stage(
            flagged_records.select(
                "request_id",
                "t",
                *records.ARRIVAL_ORDER,
                raw_value,
                records.DEDUP_STATUS_COLUMN,
            )
        )
    )


def dropped_records(
    spark: SparkSession, data_dir: str, transport: Transport | None = None
) -> DataFrame:
    """List the records dropped by deduplication, and the fields in which they differ from the retained record.

    Most are exact duplicates at block boundaries. The rest hold values that appear in no series, such as
    those from the local-time hour that repeats when daylight saving time ends.
    """
    inputs = Inputs(spark, data_dir, transport)
    return Download(
        inputs.table("data_requests"), inputs.table("product_rules"), inputs.service
    ).dropped_records


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten fetched records of any nesting depth into one row per field, with its dotted path and JSON type."""
    exploded_json = F.posexplode_outer(records.parse_record_array("string")).alias(
        "pos", "json"
    )
    raw_records = (
        Inputs(spark, data_dir)
        .answers.select(*BLOCK_KEY, exploded_json)
        .filter(F.isnotnull("pos"))
    )
    return flattening.to_field_rows(flattening.flatten_records(raw_records, "json"))


def parse_observation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched record's raw and parsed timestamp, to identify records without a valid one."""
    return records.extract_records(Inputs(spark, data_dir).answers).select(
        *BLOCK_KEY, "pos", "t_text", "t"
    )


def coerce_numeric(
    spark: SparkSession, data_dir: str, max_columns: int | None = None
) -> DataFrame:
    """Return all fetched series as one table with the product and a typed column per field.

    For a field with both numeric and text values, its column holds the numbers and ``<field>_text`` holds
    the raw values, only for products in which text occurs. With ``max_columns``, only each product's
    most frequent fields get columns; the rest are typed and stored in the variant column ``other_fields``.
    """
    inputs = Inputs(spark, data_dir)
    download = Download(
        inputs.table("data_requests"), inputs.table("product_rules"), inputs.service
    )
    return download.limited_series(max_columns)


def union_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union newly fetched GMT records with the stored readings into a complete delivery log.

    Columns are matched by name, missing columns are filled with null, and duplicates are retained.
    """
    inputs = Inputs(spark, data_dir)
    gmt_responses = normalize_arguments(inputs.answers).filter(
        F.col("time_zone") == "gmt"
    )
    fetched_records = records.extract_records(gmt_responses).filter(F.isnotnull("t"))
    numeric_fields = ("v", "s", "d", "g")
    text_fields = ("f", "q")
    return records.union_blocks(
        normalize_readings(inputs.readings).select(
            *READING_KEY, *numeric_fields, *text_fields, "reading_id"
        ),
        fetched_records.select(
            *BLOCK_KEY,
            *READING_KEY,
            *map(records.number_field, numeric_fields),
            *map(records.text_field, text_fields),
        ),
    )


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: the months in which the service started or stopped sending a field for a product."""
    return records.detect_schema_drift(
        records.decode_observations(Inputs(spark, data_dir).answers)
    )
