"""Service endpoints and builders for their request URLs and payloads."""

from dataclasses import dataclass
from xml.sax.saxutils import quoteattr

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideway.functions.text import form_encode
from tideway.functions.times import format_bound

# Station document sections that are only returned when requested. Both spellings of the tide
# offsets section are listed because the service has been observed to use either.
DOCUMENT_SECTIONS = (
    "details,sensors,products,disclaimers,notices,datums,harcon,tidepredoffets,tidepredoffsets,"
    "benchmarks,nearby,bins,deployments,currentpredictionoffsets,floodlevels"
)


@dataclass(frozen=True)
class Endpoints:
    """URLs of the four service endpoints. The defaults are placeholders that do not resolve."""

    series: str = "https://gauges.example/series"
    catalog: str = "https://gauges.example/stations.json"
    stations: str = "https://gauges.example/stations"
    inventory: str = "https://gauges.example/inventory"
    inventory_namespace: str = "urn:example:inventory"
    application: str = "tide_jobs"

    def series_url(self) -> Column:
        """Build the request URL for a block, with only the query parameters that apply to its product."""
        query_params = {
            "begin_date": format_bound("block_begin"),
            "end_date": format_bound("block_end"),
            "station": F.col("station_id"),
            "product": F.col("product"),
            "application": F.lit(self.application),
            "format": F.lit("json"),
            "units": F.col("units"),
            "time_zone": F.col("time_zone"),
            "datum": F.when(F.col("needs_datum"), F.col("datum")),
            "bin": F.when(F.col("needs_bin"), F.col("bin_num").cast("string")),
            "interval": F.col("interval_code"),
        }
        pairs = (
            F.concat(F.lit(f"{name}="), form_encode(value))
            for name, value in query_params.items()
        )
        return F.concat(F.lit(self.series.rstrip("?") + "?"), F.concat_ws("&", *pairs))

    def metadata_url(self, units: str | Column) -> Column:
        """Build the URL of the full metadata document for ``station_id``."""
        query = F.lit(f".json?expand={DOCUMENT_SECTIONS}&units="), form_encode(
            F.lit(units)
        )
        return F.concat(
            F.lit(self.stations.rstrip("/") + "/"), form_encode("station_id"), *query
        )

    def inventory_message(self) -> Column:
        """Build the SOAP message that requests the inventory for ``station_id``."""
        prefix = (
            '<s:Envelope xmlns:s="http://schemas.xmlsoap.org/soap/envelope/"><s:Body>'
            f"<Parameters xmlns={quoteattr(self.inventory_namespace)}><stationId>"
        )
        suffix = "</stationId></Parameters></s:Body></s:Envelope>"
        return F.concat(F.lit(prefix), form_encode("station_id"), F.lit(suffix))
