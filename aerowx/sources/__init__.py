"""Sources and sinks.

* ``tables``     -- readers for the landed Parquet tables, explicit schemas.
* ``schemas``    -- those schemas and the raw JSON record layouts.
* ``rawfiles``   -- recursive JSON scans with reject reporting, the airport
  CSV, lineage stamping.
* ``layerstore`` -- layer tables fully replaced atomically as new versions.
"""

from aerowx.sources.tables import (
    airport_directory,
    feed_responses,
    metar_reports,
    read_table,
    taf_bulletins,
)

__all__ = [
    "airport_directory",
    "feed_responses",
    "metar_reports",
    "read_table",
    "taf_bulletins",
]
