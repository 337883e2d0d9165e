"""Case-system jobs: each reads the landed case tables from a folder and returns a result.

Every function takes the session and the folder holding the tables (one
Parquet dataset per table, named as the table) plus optional parameters.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from brasa.operators import backlog, clients, report_changes
from brasa.operators import movements as M
from brasa.operators import routing as R
from brasa.operators import sequences as S
from brasa.params import EXCLUDED_SENDERS, WATCHED_AREAS
from brasa.session import use_utc
from brasa.sources.tables import Tables


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, base_dir)


def movement_log_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hand-off log with verbatim repeats removed."""
    return M.dedupe_movements(_tables(spark, base_dir).movimento_processo)


def movement_log_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of quality problems in the hand-off log."""
    t = _tables(spark, base_dir)
    return M.movement_log_audit(t.movimento_processo, t.processo, t.area, t.usuario, t.codigo_processo)


def case_current_flag_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases with no or several current movements."""
    return M.case_current_flag_anomalies(_tables(spark, base_dir).movimento_processo)


def case_movement_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered live hand-offs per case with the previous area and gap."""
    return S.case_movement_history(_tables(spark, base_dir).movimento_processo)


def area_handoff_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live hand-offs and cases per (sending area, receiving area)."""
    return M.area_handoff_matrix(_tables(spark, base_dir).movimento_processo)


def area_backlog_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases currently in each receiving area and the oldest wait."""
    t = _tables(spark, base_dir)
    return M.area_backlog_current(t.movimento_processo, t.area)


def user_workload_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases currently assigned per receiving user."""
    t = _tables(spark, base_dir)
    return M.user_workload_current(t.movimento_processo, t.usuario)


def area_dwell_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time spent in each receiving area before the next hand-off."""
    return S.area_dwell_time(_tables(spark, base_dir).movimento_processo)


def case_watched_reentries(spark: SparkSession, base_dir: str, watched: Sequence[str] = WATCHED_AREAS) -> DataFrame:
    """Cases entering the watched areas more than once."""
    return S.case_watched_reentries(_tables(spark, base_dir).movimento_processo, watched)


def area_daily_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily live hand-offs into and out of each area."""
    return M.area_daily_flow(_tables(spark, base_dir).movimento_processo)


def case_cycle_time(spark: SparkSession, base_dir: str, watched: Sequence[str] = WATCHED_AREAS) -> DataFrame:
    """Hours from first arrival in the watched areas to the first exit after it."""
    return R.case_cycle_time(_tables(spark, base_dir).movimento_processo, watched)


def area_monthly_distinct_cases_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct cases per receiving area and month."""
    return M.area_monthly_distinct_cases_approx(_tables(spark, base_dir).movimento_processo)


def area_dwell_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate dwell-time quantiles per receiving area."""
    return S.area_dwell_quantiles_approx(_tables(spark, base_dir).movimento_processo)


def case_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of status-to-status transitions in live sequences."""
    return S.case_status_transitions(_tables(spark, base_dir).movimento_processo)


def case_path_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct routes through receiving areas and their case counts."""
    return S.case_path_variants(_tables(spark, base_dir).movimento_processo)


def first_arrival_per_area(spark: SparkSession, base_dir: str, watched: Sequence[str] = WATCHED_AREAS) -> DataFrame:
    """First hand-off into each watched area per case."""
    return R.first_arrival_per_area(_tables(spark, base_dir).movimento_processo, watched)


def first_arrival_per_case(spark: SparkSession, base_dir: str, watched: Sequence[str] = WATCHED_AREAS) -> DataFrame:
    """Earliest arrival(s) per case in the watched areas."""
    return R.first_arrival_per_case(_tables(spark, base_dir).movimento_processo, watched)


def first_exit_per_case(spark: SparkSession, base_dir: str, watched: Sequence[str] = WATCHED_AREAS) -> DataFrame:
    """Earliest first exit per case from the watched areas."""
    return R.first_exit_per_case(_tables(spark, base_dir).movimento_processo, watched)


def current_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movements flagged current, with lookups."""
    t = _tables(spark, base_dir)
    return R.current_status(t.movimento_processo, t.usuario, t.area, t.codigo_processo)


def client_pick(spark: SparkSession, base_dir: str) -> DataFrame:
    """One located client per case."""
    t = _tables(spark, base_dir)
    return R.client_pick(t.processo_cliente, t.cliente, t.cep, t.municipio)


def previous_status(spark: SparkSession, base_dir: str, excluded: Sequence[str] = EXCLUDED_SENDERS) -> DataFrame:
    """Status before the newest live movement."""
    t = _tables(spark, base_dir)
    return R.previous_status(t.movimento_processo, t.usuario, t.area, t.codigo_processo, excluded)


def case_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipality name per case."""
    t = _tables(spark, base_dir)
    return R.case_municipality(t.processo, t.municipio_ba, t.municipio)


def case_routing_report(spark: SparkSession, base_dir: str, watched: Sequence[str] = WATCHED_AREAS,
                        excluded: Sequence[str] = EXCLUDED_SENDERS) -> DataFrame:
    """The full routing report, ordered by case id."""
    t = _tables(spark, base_dir)
    return R.case_routing_report(t.movimento_processo, t.processo, t.processo_cliente, t.cliente, t.cep,
                                 t.municipio, t.municipio_ba, t.area, t.usuario, t.codigo_processo,
                                 watched, excluded)


def case_report_preview(spark: SparkSession, base_dir: str, rows: int = 5) -> DataFrame:
    """The report's first rows by case id, for a look at a run's result."""
    return R.preview(case_routing_report(spark, base_dir), rows=rows)


def arrivals_lenient_collation(spark: SparkSession, base_dir: str,
                               watched: Sequence[str] = WATCHED_AREAS) -> DataFrame:
    """First arrivals comparing ids and codes without case or trailing spaces."""
    return R.arrivals_lenient_collation(_tables(spark, base_dir).movimento_processo, watched)


def area_backlog_month_end(spark: SparkSession, base_dir: str, first: _dt.date = _dt.date(2016, 1, 1),
                           last: _dt.date = _dt.date(2025, 12, 1)) -> DataFrame:
    """Cases each area held at the end of every month."""
    return backlog.month_end_backlog(_tables(spark, base_dir).movimento_processo, first, last)


def client_case_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's cases in order of opening."""
    t = _tables(spark, base_dir)
    return clients.client_case_history(t.processo_cliente, t.processo)


def case_report_changes(spark: SparkSession, base_dir: str, since: _dt.datetime = _dt.datetime(2025, 1, 1),
                        watched: Sequence[str] = WATCHED_AREAS, excluded: Sequence[str] = EXCLUDED_SENDERS) -> DataFrame:
    """Rows of the routing report that appeared or vanished since a point in time."""
    t = _tables(spark, base_dir)

    def report(log: DataFrame) -> DataFrame:
        return R.case_routing_report(log, t.processo, t.processo_cliente, t.cliente, t.cep, t.municipio,
                                     t.municipio_ba, t.area, t.usuario, t.codigo_processo, watched, excluded, ordered=False)

    return report_changes.report_changes(t.movimento_processo, since, report)
