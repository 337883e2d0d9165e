"""brasa: Spark jobs for satellite fire-detection feeds and case hand-off routing.

Two products share this package:

* hotspot ingestion: landed feed files (yearly archives, monthly and daily CSVs)
  are validated, parsed, cleaned for one state and merged into a detection table
  where the first row loaded for a rounded location and time wins;
* case routing: a log of case hand-offs between areas is condensed into a report
  of each case's first arrival in a set of watched areas, first exit, current and
  previous status, with classification and location lookups.

Everything is expressed as DataFrame transformations so that Catalyst plans the
work and the cluster runs it; Python code only orchestrates.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
