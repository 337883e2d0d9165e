"""The case-routing report and its branches.

Each branch condenses the hand-off log to at most a few rows per case with
aggregations (``min``/``max`` over ordered structs), which Spark evaluates
partially before the shuffle; a case holding a large share of the log therefore
never lands whole in one task. The branches are then joined on the case id,
all on one hash partitioning, and small code lists are broadcast after a size
check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brasa.operators.movements import code_names, dedupe_movements, is_blank, live, status_names
from brasa.params import CASE_STATE_CODE, EXCLUDED_SENDERS, NO_MUNICIPALITY, WATCHED_AREAS
from brasa.session import fresh_work_dir

REPORT_COLUMNS: list[tuple[str, str]] = [
    # (column name, export label); the labels are the report's published headers.
    ("case_id", "processo_id"),
    ("case_number", "Número do Processo"),
    ("case_family", "Família Processo"),
    ("case_group", "Grupo do Processo"),
    ("case_type", "Tipo de Processo"),
    ("description", "Fato Gerador"),
    ("opened_at", "Data de Formação"),
    ("case_municipality", "Municipio no Processo"),
    ("arrived_at", "Data de Distribuição para Área"),
    ("arrival_area", "Área"),
    ("arrival_area_abbr", "sigla"),
    ("arrival_owner", "Responsável inicial na Área"),
    ("current_at", "Data do Status Atual"),
    ("current_sender", "Realizador Status Atual"),
    ("current_sender_area", "Area Realizador Status Atual"),
    ("current_status", "Status Atual"),
    ("current_owner", "Responsável Atual"),
    ("current_owner_area", "Área Responsável Atual"),
    ("exited_at", "Data de Distribuição para fora da Área"),
    ("client_municipality", "Municipio do Cliente"),
    ("client_state", "UF do Cliente"),
    ("previous_at", "Data Status anterior à conclusão"),
    ("previous_status", "Status anterior à conclusão"),
    ("previous_sender", "Responsável anterior à conclusão"),
    ("previous_sender_area", "Área Responsável anterior à conclusão"),
]


def _first_key(time_col: str = "data_hora") -> Column:
    """Ascending order with null times first, ties by smaller movement id."""
    return F.struct(F.col(time_col).isNotNull().alias("has_time"), F.col(time_col).alias("t"),
                    F.col("movimento_id").alias("id"))


def _newest_key(time_col: str = "data_hora") -> Column:
    """Compare with ``max``: newest time first, null times last, ties by larger id."""
    return F.struct(F.col(time_col).isNotNull().alias("has_time"), F.col(time_col).alias("t"),
                    F.col("movimento_id").alias("id"))


def first_arrival_per_area(movements: DataFrame, watched: Sequence[str] = WATCHED_AREAS) -> DataFrame:
    """First hand-off into each watched area per case (null times sort first)."""
    # Repeated log rows are verbatim copies, which min/max ignore: no de-duplication needed.
    inbound = movements.where(F.col("area_usuario_destino_id").isin(list(watched)) & ~is_blank(F.col("processo_id")))
    first = inbound.groupBy("processo_id", F.col("area_usuario_destino_id").alias("area_id")).agg(
        F.min(F.struct(_first_key().alias("k"), F.col("usuario_destino_id").alias("u"))).alias("m"))
    return first.select("processo_id", "area_id", F.col("m.u").alias("usuario_id"),
                        F.col("m.k.t").alias("data_hora"), F.col("m.k.id").alias("movimento_id"))


def earliest_per_case(per_area: DataFrame) -> DataFrame:
    """Rows whose time equals their case's earliest non-null time (ties kept).

    The input holds at most one row per watched area and case, so a window
    per case stays small whatever the case's share of the log.
    """
    earliest = F.min("data_hora").over(Window.partitionBy("processo_id"))
    return per_area.withColumn("_min", earliest).where(F.col("data_hora") == F.col("_min")).drop("_min")


def first_arrival_per_case(movements: DataFrame, watched: Sequence[str] = WATCHED_AREAS) -> DataFrame:
    """When each case first reached any watched area; simultaneous areas all kept."""
    return earliest_per_case(first_arrival_per_area(movements, watched))


def first_exit_per_case(movements: DataFrame, watched: Sequence[str] = WATCHED_AREAS) -> DataFrame:
    """Earliest first exit from a watched area to an unwatched, non-null area."""
    w = list(watched)
    exits = movements.where(F.col("area_usuario_inicio_id").isin(w) & F.col("area_usuario_destino_id").isNotNull()
                      & ~F.col("area_usuario_destino_id").isin(w))
    per_origin = exits.groupBy("processo_id", "area_usuario_inicio_id").agg(F.min(_first_key()).alias("k"))
    return per_origin.groupBy("processo_id").agg(F.min("k.t").alias("exited_at"))


def exits_after(movements: DataFrame, watched: Sequence[str] = WATCHED_AREAS) -> DataFrame:
    """All exit movements (watched -> non-null unwatched) with a time."""
    w = list(watched)
    return (movements
            .where(F.col("area_usuario_inicio_id").isin(w) & F.col("area_usuario_destino_id").isNotNull()
                   & ~F.col("area_usuario_destino_id").isin(w) & F.col("data_hora").isNotNull())
            .select("processo_id", "data_hora"))


def case_cycle_time(movements: DataFrame, watched: Sequence[str] = WATCHED_AREAS) -> DataFrame:
    """Hours from first arrival in the watched areas to the first exit at or after it."""
    arrivals = (first_arrival_per_case(movements, watched)
                .groupBy("processo_id").agg(F.min("data_hora").alias("arrived_at")))
    exits = exits_after(movements, watched).withColumn("day", F.to_date("data_hora"))
    arrivals = arrivals.withColumn("day", F.to_date("arrived_at"))
    # Exits on the day of arrival are compared one by one. Of later days the first exit will do, which leaves few rows
    # of a case however busy it is.
    same_day = exits.join(arrivals, ["processo_id", "day"]).where(F.col("data_hora") >= F.col("arrived_at"))
    later = (exits.groupBy("processo_id", "day").agg(F.min("data_hora").alias("data_hora")).withColumnRenamed("day", "left_on")
             .join(arrivals, "processo_id").where(F.col("left_on") > F.col("day")))
    columns = ["processo_id", "arrived_at", "data_hora"]
    firsts = (same_day.select(columns).unionByName(later.select(columns))
              .groupBy("processo_id", "arrived_at").agg(F.min("data_hora").alias("exited_at")))
    hours = (F.unix_micros(F.col("exited_at").cast("timestamp")) - F.unix_micros(F.col("arrived_at").cast("timestamp"))) / 3.6e9
    return firsts.select("processo_id", "arrived_at", "exited_at", hours.alias("hours"))


def _user_names(usuario: DataFrame) -> DataFrame:
    return usuario.select("usuario_id", "nome").dropDuplicates(["usuario_id"])


def _area_lookup(area: DataFrame) -> DataFrame:
    return area.select("area_id", "area", "sigla").dropDuplicates(["area_id"])


def current_status(movements: DataFrame, usuario: DataFrame, area: DataFrame, codes: DataFrame) -> DataFrame:
    """Movements flagged current and not deleted, with names of status, users and areas."""
    cur = dedupe_movements(live(movements).where(F.col("fim_da_fila") == 1))
    users = _user_names(usuario)
    areas = _area_lookup(area)
    statuses = status_names(codes)
    out = (
        cur.join(statuses, "status_processo_id", "left")
        .join(users.select(F.col("usuario_id").alias("usuario_inicio_id"), F.col("nome").alias("current_sender")),
              "usuario_inicio_id", "left")
        .join(users.select(F.col("usuario_id").alias("usuario_destino_id"), F.col("nome").alias("current_owner")),
              "usuario_destino_id", "left")
        .join(areas.select(F.col("area_id").alias("area_usuario_inicio_id"), F.col("sigla").alias("current_sender_area")),
              "area_usuario_inicio_id", "left")
        .join(areas.select(F.col("area_id").alias("area_usuario_destino_id"), F.col("sigla").alias("current_owner_area")),
              "area_usuario_destino_id", "left")
    )
    return out.select("movimento_id", "processo_id", F.col("data_hora").alias("current_at"),
                      F.col("status_name").alias("current_status"), "current_sender", "current_sender_area",
                      "current_owner", "current_owner_area")


def client_pick(bridge: DataFrame, cliente: DataFrame, cep: DataFrame, municipio: DataFrame) -> DataFrame:
    """One client per case: the smallest action flag (null first), then smallest client id."""
    picked = bridge.groupBy("processo_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("registro_count"),
        F.min(F.struct(F.col("gerador_acao").isNotNull().alias("has"), F.col("gerador_acao").alias("g"),
                       F.col("cliente_id").alias("c"))).alias("m"))
    picked = picked.select(
        "processo_id", F.col("m.c").alias("cliente_id"), F.col("m.g").alias("gerador_acao"), "registro_count",
        F.when(F.col("registro_count") > 1, F.lit("0")).otherwise(F.col("m.g")).alias("gerador_acao_final"))
    postcodes = (cep.select("cep_id", F.col("municipio_id").alias("_mun"),
                                             F.col("uf_id").alias("_uf")).dropDuplicates(["cep_id"]))
    places = (municipio.select(F.col("municipio_id").alias("_mun"), F.col("uf_id").alias("_uf"),
                                                F.col("municipio").alias("client_municipality"),
                                                F.col("uf_id").alias("client_state"))
                               .dropDuplicates(["_mun", "_uf"]))
    clients = cliente.select("cliente_id", "cep_id").dropDuplicates(["cliente_id"])
    located = (picked.join(clients, "cliente_id", "left")
               .join(postcodes, "cep_id", "left")
               .join(places, ["_mun", "_uf"], "left"))
    return located.select("processo_id", "cliente_id", "gerador_acao", "registro_count", "gerador_acao_final",
                          "client_municipality", "client_state")


def previous_status(movements: DataFrame, usuario: DataFrame, area: DataFrame, codes: DataFrame,
                    excluded: Sequence[str] = EXCLUDED_SENDERS) -> DataFrame:
    """Status before the newest live movement, skipping excluded or unknown senders.

    Ranking every live movement newest first and skipping rank 1 equals
    excluding the single newest movement; the answer is then the newest of the
    remaining eligible movements. Both steps are aggregations plus one join on
    the case id, instead of a window that would sort a whole case in one task.
    """
    mov = live(movements)  # only max() over movements follows: copies change nothing
    newest = mov.groupBy("processo_id").agg(F.max(_newest_key()).alias("_top"))
    areas = _area_lookup(area)
    senders = areas.select(F.col("area_id").alias("area_usuario_inicio_id"), F.col("sigla").alias("previous_sender_area"))
    eligible = (mov.join(senders, "area_usuario_inicio_id", "left")
                .where(F.col("previous_sender_area").isNotNull() & ~F.col("previous_sender_area").isin(list(excluded))))
    rest = (eligible.join(newest, eligible["processo_id"].eqNullSafe(newest["processo_id"]))
            .where(F.col("movimento_id") != F.col("_top.id"))
            .drop(newest["processo_id"]))
    best = rest.groupBy("processo_id").agg(F.max(F.struct(
        _newest_key().alias("k"), F.col("status_processo_id").alias("s"), F.col("usuario_inicio_id").alias("u"),
        F.col("previous_sender_area").alias("a"))).alias("m"))
    users = _user_names(usuario)
    statuses = status_names(codes)
    out = (best.select("processo_id", F.col("m.k.t").alias("previous_at"), F.col("m.s").alias("status_processo_id"),
                       F.col("m.u").alias("usuario_id"), F.col("m.a").alias("previous_sender_area"))
           .join(statuses, "status_processo_id", "left")
           .join(users, "usuario_id", "left"))
    return out.select("processo_id", "previous_at", F.col("status_name").alias("previous_status"),
                      F.col("nome").alias("previous_sender"), "previous_sender_area")


def _preferred_and_general(municipio_ba: DataFrame, municipio: DataFrame,
                           state_code: str = CASE_STATE_CODE) -> tuple[DataFrame, DataFrame]:
    preferred = (
        municipio_ba.where(F.col("uf_id") == state_code)
        .select("municipio_id", F.col("municipio").alias("_preferred")).dropDuplicates(["municipio_id"]))
    general = (
        municipio.where(F.col("uf_id") == state_code)
        .select("municipio_id", F.col("municipio").alias("_general")).dropDuplicates(["municipio_id"]))
    return preferred, general


def municipality_name(present: Column, municipio_id: Column) -> Column:
    """Sentinel for a missing case row or id, else preferred then general name."""
    return (F.when(~present | municipio_id.isNull(), F.lit(NO_MUNICIPALITY))
            .otherwise(F.coalesce(F.col("_preferred"), F.col("_general"))))


def case_municipality(processo: DataFrame, municipio_ba: DataFrame, municipio: DataFrame,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Each case's municipality name, with a sentinel when it has no id; ``keep`` names further columns."""
    preferred, general = _preferred_and_general(municipio_ba, municipio)
    named = processo.join(preferred, "municipio_id", "left").join(general, "municipio_id", "left")
    return named.select("processo_id", municipality_name(F.lit(True), F.col("municipio_id")).alias("case_municipality"),
                        *keep)


def case_milestones(movements: DataFrame, watched: Sequence[str] = WATCHED_AREAS) -> DataFrame:
    """``(processo_id, arrivals, exited_at, newest_id)`` of each case that reached a watched area, in one pass of the log.

    ``arrivals`` are those of :func:`first_arrival_per_case`, ``exited_at`` is
    that of :func:`first_exit_per_case`, and ``newest_id`` the newest live
    movement. A hand-off counts once for each of the three that it may be.
    """
    w = list(watched)
    inside = F.col("area_usuario_destino_id").isin(w)
    leaves = F.col("area_usuario_inicio_id").isin(w) & F.col("area_usuario_destino_id").isNotNull() & ~inside
    roles = F.array_compact(F.array(
        F.when(inside, F.struct(F.lit("in").alias("role"), F.col("area_usuario_destino_id").alias("area_id"))),
        F.when(leaves, F.struct(F.lit("out").alias("role"), F.col("area_usuario_inicio_id").alias("area_id"))),
        F.when(F.col("excluido") == 0, F.struct(F.lit("live").alias("role"), F.lit(None).cast("string").alias("area_id")))))
    # At most two rows per watched area and one more remain of a case, whatever its share of the log. Each role keeps
    # only the end that it needs, which halves what is shuffled.
    alive = F.col("r.role") == "live"
    ends = (movements.where(~is_blank(F.col("processo_id"))).withColumn("r", F.explode(roles))
            .groupBy("processo_id", "r").agg(
                F.min(F.when(~alive, F.struct(_first_key().alias("k"), F.col("usuario_destino_id").alias("u")))).alias("first"),
                F.max(F.when(alive, _newest_key())).alias("last")))
    entry = F.struct(F.col("first.k.t").alias("data_hora"), F.col("r.area_id").alias("area_id"),
                     F.col("first.u").alias("usuario_id"))
    arrived = (F.col("r.role") == "in") & F.col("first.k.has_time")
    cases = ends.groupBy("processo_id").agg(
        F.collect_list(F.when(arrived, entry)).alias("arrivals"),
        F.min(F.when(F.col("r.role") == "out", F.col("first.k.t"))).alias("exited_at"),
        F.max(F.when(F.col("r.role") == "live", F.col("last.id"))).alias("newest_id"))
    earliest = F.array_min(F.transform("arrivals", lambda a: a["data_hora"]))
    return (cases.where(F.size("arrivals") > 0)
            .withColumn("arrivals", F.filter("arrivals", lambda a: a["data_hora"] == earliest)))


def latest_movements(movements: DataFrame, cases: DataFrame, area: DataFrame,
                     excluded: Sequence[str] = EXCLUDED_SENDERS) -> DataFrame:
    """Current movements of ``cases`` (processo_id, newest_id), each with the case's previous one, in one pass of the log.

    ``current`` is null for a case without a current movement, ``previous``
    without a previous one as :func:`previous_status` defines it.
    """
    senders = _area_lookup(area).select(F.col("area_id").alias("area_usuario_inicio_id"), "sigla")
    rows = live(movements).join(cases, "processo_id").join(senders, "area_usuario_inicio_id", "left")
    # A current movement keeps a row of its own; of all that may be the previous one, the newest remains.
    before = F.col("sigla").isNotNull() & ~F.col("sigla").isin(list(excluded)) & (F.col("movimento_id") != F.col("newest_id"))
    slots = F.array_compact(F.array(
        F.when(F.col("fim_da_fila") == 1, F.struct(F.lit(True).alias("current"), F.col("movimento_id").alias("id"))),
        F.when(before, F.struct(F.lit(False).alias("current"), F.lit(None).cast("long").alias("id")))))
    details = F.struct(_newest_key().alias("k"), *[F.col(c) for c in (
        "status_processo_id", "usuario_inicio_id", "usuario_destino_id", "area_usuario_inicio_id", "area_usuario_destino_id")])
    kept = rows.withColumn("slot", F.explode(slots)).groupBy("processo_id", "slot").agg(F.max(details).alias("m"))
    case = Window.partitionBy("processo_id")
    return (kept.withColumn("previous", F.max(F.when(~F.col("slot.current"), F.col("m"))).over(case))
            .withColumn("some", F.max("slot.current").over(case)).where(F.col("slot.current") | ~F.col("some"))
            .select("processo_id", F.when(F.col("slot.current"), F.col("m")).alias("current"), "previous"))


def case_routing_report(movements: DataFrame, processo: DataFrame, bridge: DataFrame, cliente: DataFrame,
                        cep: DataFrame, municipio: DataFrame, municipio_ba: DataFrame, area: DataFrame,
                        usuario: DataFrame, codes: DataFrame, watched: Sequence[str] = WATCHED_AREAS,
                        excluded: Sequence[str] = EXCLUDED_SENDERS, ordered: bool = True) -> DataFrame:
    """The 25-column routing report, one row per first arrival and current movement.

    The log is read twice: once for what happened to each case in the watched
    areas, and once for the current and previous movements of those cases.
    """
    # Written once, since the second pass and the report both need them. Parquet takes a fraction of a checkpoint's space.
    spark, path = movements.sparkSession, fresh_work_dir(movements.sparkSession, "milestones")
    found = case_milestones(movements, watched)
    found.write.parquet(path)
    milestones = spark.read.schema(found.schema).parquet(path)
    latest = latest_movements(movements, milestones.select("processo_id", "newest_id"), area, excluded)
    cases = processo.select(
        "processo_id", F.col("numero").alias("case_number"), F.col("descricao").alias("description"),
        F.col("data_formacao").alias("opened_at"), "municipio_id", "familia_processo_id",
        "grupo_tipo_processo_id", "tipo_processo_id", F.lit(True).alias("_present"))
    clients = client_pick(bridge, cliente, cep, municipio).select("processo_id", "client_municipality", "client_state")
    # Case-keyed joins first, all on the same partitioning of processo_id.
    by_case = (milestones.join(latest, "processo_id", "left").join(cases, "processo_id", "left")
               .join(clients, "processo_id", "left").withColumn("arrival", F.explode("arrivals")))

    preferred, general = _preferred_and_general(municipio_ba, municipio)
    areas = _area_lookup(area)
    users = _user_names(usuario)
    fam = code_names(codes, "familia_processo", "familia_processo_id", "case_family")
    grp = code_names(codes, "grupo_tipo_processo", "grupo_tipo_processo_id", "case_group")
    typ = code_names(codes, "tipo_processo", "tipo_processo_id", "case_type")
    full = (by_case.join(fam, "familia_processo_id", "left")
            .join(grp, "grupo_tipo_processo_id", "left")
            .join(typ, "tipo_processo_id", "left")
            .join(preferred, "municipio_id", "left")
            .join(general, "municipio_id", "left")
            .join(areas.select(F.col("area_id").alias("_in"), F.col("area").alias("arrival_area"),
                               F.col("sigla").alias("arrival_area_abbr")), F.col("arrival.area_id") == F.col("_in"), "left"))
    for name, key in (("arrival_owner", "arrival.usuario_id"), ("current_sender", "current.usuario_inicio_id"),
                      ("current_owner", "current.usuario_destino_id"), ("previous_sender", "previous.usuario_inicio_id")):
        named = users.select(F.col("usuario_id").alias(f"_{name}"), F.col("nome").alias(name))
        full = full.join(named, F.col(key) == F.col(f"_{name}"), "left")
    for name, key in (("current_sender_area", "current.area_usuario_inicio_id"),
                      ("current_owner_area", "current.area_usuario_destino_id"),
                      ("previous_sender_area", "previous.area_usuario_inicio_id")):
        named = areas.select(F.col("area_id").alias(f"_{name}"), F.col("sigla").alias(name))
        full = full.join(named, F.col(key) == F.col(f"_{name}"), "left")
    for name, key in (("current_status", "current.status_processo_id"), ("previous_status", "previous.status_processo_id")):
        named = status_names(codes).toDF(f"_{name}", name)
        full = full.join(named, F.col(key) == F.col(f"_{name}"), "left")
    report = full.select(
        F.col("processo_id").alias("case_id"), "case_number", "case_family", "case_group", "case_type",
        "description", "opened_at",
        municipality_name(F.col("_present").isNotNull(), F.col("municipio_id")).alias("case_municipality"),
        F.col("arrival.data_hora").alias("arrived_at"), "arrival_area", "arrival_area_abbr", "arrival_owner",
        F.col("current.k.t").alias("current_at"), "current_sender", "current_sender_area", "current_status", "current_owner",
        "current_owner_area", "exited_at", "client_municipality", "client_state",
        F.col("previous.k.t").alias("previous_at"), "previous_status", "previous_sender", "previous_sender_area")
    return report.orderBy("case_id") if ordered else report


def arrivals_lenient_collation(movements: DataFrame, watched: Sequence[str] = WATCHED_AREAS) -> DataFrame:
    """First arrival per case comparing ids and area codes without case or trailing spaces.

    The compared values are folded (trailing spaces removed, lower-cased) into
    grouping keys; the output shows the trimmed original text of the group's
    chosen row, so that keys and visible values agree.
    """
    folded_watched = sorted({w.rstrip(" ").lower() for w in watched})
    mov = movements.select(
        "movimento_id", "data_hora", "usuario_destino_id",
        F.rtrim(F.col("processo_id")).alias("case_trim"),
        F.rtrim(F.col("area_usuario_destino_id")).alias("area_trim"))
    mov = (mov.withColumn("case_key", F.lower("case_trim")).withColumn("area_key", F.lower("area_trim"))
           .where(F.col("area_key").isin(folded_watched) & F.col("case_trim").isNotNull() & (F.col("case_trim") != "")))
    first = mov.groupBy("case_key", "area_key").agg(F.min(F.struct(
        _first_key().alias("k"), F.col("usuario_destino_id").alias("u"), F.col("case_trim").alias("c"),
        F.col("area_trim").alias("a"))).alias("m"))
    per_area = first.select(F.col("case_key").alias("processo_id"), "area_key",
                            F.col("m.c").alias("case_shown"), F.col("m.a").alias("area_shown"),
                            F.col("m.u").alias("usuario_id"), F.col("m.k.t").alias("data_hora"),
                            F.col("m.k.id").alias("movimento_id"))
    kept = earliest_per_case(per_area)
    # One displayed id per case: the trimmed text of its earliest qualifying row.
    shown = kept.groupBy("processo_id").agg(F.min(F.struct("data_hora", "movimento_id", "case_shown")).alias("s"))
    return (kept.join(shown, "processo_id")
            .select(F.col("s.case_shown").alias("processo_id"), F.col("area_shown").alias("area_id"),
                    "usuario_id", "data_hora", "movimento_id"))


def preview(df: DataFrame, order: Sequence[str] = ("case_id",), rows: int = 5) -> DataFrame:
    """The first rows in ``order`` (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(rows)
