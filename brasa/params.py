"""Default parameters of the two products, all overridable per call."""

from __future__ import annotations

import datetime as _dt

# Area codes whose arrivals and exits the routing report follows.
WATCHED_AREAS: tuple[str, ...] = ("0199", "0054", "0200", "0025", "0279", "0198", "0085", "0278")

# Sender abbreviations skipped when looking for the previous status:
# the front-desk area and the automatic area.
EXCLUDED_SENDERS: tuple[str, ...] = ("ATEND", "SISTEMA")

# Municipality label for a case that carries no municipality id.
NO_MUNICIPALITY = "Sem registro no banco"

# State code of the preferred municipality names.
CASE_STATE_CODE = "BA"

# State whose detections are kept, compared exactly.
STATE = "BAHIA"

# Text layout of detection times in the feeds.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Reference date for due periods and rebuilds.
AS_OF = _dt.date(2025, 12, 16)

# First year of the yearly archives.
FIRST_YEAR = 2003

# Spatial reference of the stored points (WGS 84).
SRID = 4326
