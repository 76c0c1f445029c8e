"""Model curation: parsing stored replies and turning picks and insights into
curated tables and dashboard datasets.

Every step is a Spark job over the reply table; nothing is collected.  Replies
are parsed once (``parse_replies``) and, in jobs, stored before the curated and
insight tables are derived from them, because a model's replies cannot be
recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.functions import replies as R
from rankwise.functions.means import mean_parts, mean_result
from rankwise.operators.movers import top_k
from rankwise.operators.reports import factor_averages
from rankwise.spec import DEFAULT_SPEC, PanelSpec

PARSED, ERROR, NO_REPLY = "parsed", "error", "no_reply"


def parse_replies(replies: DataFrame, text: str = "reply_text",
                  keep: list[str] | None = None) -> DataFrame:
    """One row per reply: ``reply_id``, ``status``, ``picks``, ``insights``,
    ``reasoning`` plus the ``keep`` columns.

    status is ``no_reply`` for a null text, ``error`` when no single JSON
    object can be read, else ``parsed``; the other fields are null unless
    parsed.
    """
    keep = keep or []
    # One projection per step, so each reply is scanned and parsed once.
    spans = replies.select("reply_id", *keep, F.col(text).isNull().alias("__null"),
                           R.object_span(R.strip_fences(F.col(text))).alias("__span"))
    wrapped = spans.select("reply_id", *keep, "__null", "__span",
                           R.parse_wrapped(F.col("__span")).alias("__wrapped"))
    staged = wrapped.select("reply_id", *keep, "__null",
                            R.single_object(F.col("__span"), F.col("__wrapped")).alias("__obj"))
    status = (F.when(F.col("__null"), F.lit(NO_REPLY))
              .when(F.col("__obj").isNull(), F.lit(ERROR)).otherwise(F.lit(PARSED)))
    ok = F.col("__obj").isNotNull()
    return staged.select(
        "reply_id", status.alias("status"),
        F.when(ok, R.string_list(F.col("__obj"), R.PICKS_FIELD)).alias("picks"),
        F.when(ok, R.string_list(F.col("__obj"), R.INSIGHTS_FIELD)).alias("insights"),
        F.when(ok, R.string_field(F.col("__obj"), R.REASONING_FIELD)).alias("reasoning"),
        *keep)


def picks_exploded(parsed: DataFrame) -> DataFrame:
    """One row per pick of a parsed reply: reply_id, 1-based position, name."""
    return (parsed.where(F.col("status") == PARSED)
            .select("reply_id", F.posexplode("picks").alias("pos", "name"))
            .select("reply_id", (F.col("pos") + 1).cast("int").alias("position"), "name"))


def _name_matches(picks: DataFrame, panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Distinct picked names, each flagged ``exact`` (equals a panel entity)
    and ``loose`` (equal after trimming spaces and lower-casing both sides).

    Names are made distinct before they meet the panel, so a name picked by
    many replies is one row in these joins; the panel side is reduced to the
    picked names by semi-joins whose build side is the (smaller) name list.
    """
    names = picks.select("name").distinct()
    exact = (panel.select(F.col(spec.entity).alias("name"))
             .join(names, "name", "left_semi").distinct()
             .withColumn("exact", F.lit(True)))
    keys = names.select(F.lower(F.trim("name")).alias("__k")).distinct()
    loose = (panel.select(F.lower(F.trim(F.col(spec.entity))).alias("__k"))
             .join(keys, "__k", "left_semi").distinct()
             .withColumn("loose", F.lit(True)))
    return (names.join(exact, "name", "left")
            .withColumn("__k", F.lower(F.trim("name")))
            .join(loose, "__k", "left")
            .select("name", F.coalesce("exact", F.lit(False)).alias("exact"),
                    F.coalesce("loose", F.lit(False)).alias("loose")))


def validated_picks(parsed: DataFrame, panel: DataFrame,
                    spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Picks equal to some panel entity exactly, in reply order, repeats kept."""
    picks = picks_exploded(parsed)
    exact = (picks.select("name").distinct()
             .join(panel.select(F.col(spec.entity).alias("name")), "name", "left_semi"))
    return (picks.join(exact, "name", "left_semi")
            .select("reply_id", "position", F.col("name").alias(spec.entity)))


def unmatched_picks(parsed: DataFrame, panel: DataFrame,
                    spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Picks matching no panel entity, flagged when they match after trimming
    spaces and lower-casing both sides."""
    picks = picks_exploded(parsed)
    flags = _name_matches(picks, panel, spec)
    return (picks.join(flags.where(~F.col("exact")), "name")
            .select("reply_id", "position", "name", F.col("loose").alias("near_match")))


def curate(parsed: DataFrame, panel: DataFrame, model_of: DataFrame,
           spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every panel row of each validly picked entity, once per reply, stamped
    with the reply's model as ``selected_by``.

    ``model_of`` maps reply_id to model_name.  The distinct (reply, name)
    picks are equi-joined to the panel on the entity, which both keeps only
    exact matches and fetches their rows, so the panel is read once; the
    planner broadcasts the picks only when their measured size allows it.
    """
    chosen = (picks_exploded(parsed).select("reply_id", F.col("name").alias(spec.entity)).distinct()
              .join(model_of.select("reply_id", F.col("model_name").alias("selected_by")), "reply_id"))
    return chosen.join(panel, spec.entity).select("reply_id", *spec.columns, "selected_by")


def number_insights(parsed: DataFrame, model_of: DataFrame) -> DataFrame:
    """One row per insight of a parsed reply: rank from 1 in reply order."""
    rows = (parsed.where(F.col("status") == PARSED)
            .select("reply_id", F.posexplode("insights").alias("pos", "insight")))
    return (rows.join(model_of.select("reply_id", F.col("model_name").alias("llm_model")), "reply_id")
            .select("reply_id", (F.col("pos") + 1).cast("long").alias("rank"), "insight", "llm_model"))


def reply_coverage(parsed: DataFrame, replies: DataFrame, panel: DataFrame,
                   spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per reply: status, picks, valid picks, curated rows and insights.

    The panel is read once: its rows are counted per entity for the distinct
    picked names only.  A reply's valid picks are its picks with a count;
    its curated rows are the counts summed over its distinct valid names
    (every panel row of each picked entity, once per reply); its insights are
    the length of its parsed list.
    """
    picks = picks_exploded(parsed)
    names = picks.select("name").distinct()
    rows_per_name = (panel.groupBy(F.col(spec.entity).alias("name")).agg(F.count(F.lit(1)).alias("n_rows"))
                     .join(names, "name", "left_semi"))
    per_pair = (picks.join(rows_per_name, "name", "left")
                .groupBy("reply_id", "name")
                .agg(F.count(F.lit(1)).alias("times"), F.max("n_rows").alias("n_rows")))
    per_reply = per_pair.groupBy("reply_id").agg(
        F.sum(F.when(F.col("n_rows").isNotNull(), F.col("times"))).alias("n_valid_picks"),
        F.sum("n_rows").alias("n_curated_rows"))
    base = replies.select("reply_id", "prompt_group").join(
        parsed.select("reply_id", "status", "picks", "insights"), "reply_id", "left")
    parsed_ok = F.col("status") == PARSED
    return base.join(per_reply, "reply_id", "left").select(
        "reply_id", "prompt_group", "status",
        F.when(parsed_ok, F.size("picks")).otherwise(0).cast("long").alias("n_picks"),
        *[F.when(parsed_ok, F.coalesce(F.col(c), F.lit(0))).otherwise(0).cast("long").alias(c)
          for c in ("n_valid_picks", "n_curated_rows")],
        F.when(parsed_ok, F.size("insights")).otherwise(0).cast("long").alias("n_insights"))


def reply_quality(parsed: DataFrame) -> DataFrame:
    """Per model: replies by parse outcome, cut-off replies and empty ones.

    ``parsed`` must carry ``model_name`` and ``finish_reason``.
    """
    st = F.col("status")
    empty = (st == PARSED) & (F.size("picks") == 0) & (F.size("insights") == 0)
    return parsed.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count(F.when(st == PARSED, True)).alias("n_parsed"),
        F.count(F.when(st == ERROR, True)).alias("n_error"),
        F.count(F.when(st == NO_REPLY, True)).alias("n_no_reply"),
        F.count(F.when(F.col("finish_reason") == "length", True)).alias("n_cut_off"),
        F.count(F.when(empty, True)).alias("n_empty"))


# ---- Dashboard datasets over the curated rows --------------------------------

def curated_rows(curated: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct (entity, period) curated rows: an area-year picked by several
    replies counts once."""
    return curated.select(*spec.columns).dropDuplicates([spec.entity, spec.period])


def curated_top_entities(curated: DataFrame, k: int = 10,
                         spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The ``k`` entities with the highest exact mean score (rounded), ties by
    entity."""
    rows = curated_rows(curated, spec)
    means = (rows.groupBy(spec.entity).agg(*mean_parts(spec.score, "avg_score", spec.scale))
             .select(spec.entity, mean_result("avg_score", spec.scale)))
    ranked = top_k(means, [F.desc("avg_score"), F.asc(spec.entity)], k,
                   columns=[spec.entity, "avg_score"])
    return ranked.select(spec.entity, "avg_score")


def curated_trends(curated: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Period, entity and score of each distinct curated row."""
    return (curated_rows(curated, spec).select(spec.period, spec.entity, spec.score)
            .orderBy(spec.period, spec.entity))


def curated_factor_averages(curated: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per period, exact means of five factors (no corruption, no prefix)."""
    five = tuple(f for f in spec.factors if f != "corruption")
    return factor_averages(curated_rows(curated, spec), spec, factors=five, prefix="")


def curated_entity_count(curated: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Exactly one row: the exact number of distinct curated entities."""
    return curated.agg(F.count_distinct(spec.entity).alias("n_countries"))


def insights_list(insights: DataFrame) -> DataFrame:
    """Insights in reply order."""
    return insights.select("reply_id", "rank", "insight").orderBy("reply_id", "rank")
