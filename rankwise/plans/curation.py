"""Curation jobs over stored model replies.

Replies are parsed once per version of their files and stored; every job reads
that stored parse.  The curated and insight tables are replaced only after it
is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.operators import curation as C
from rankwise.operators.mentions import mentions
from rankwise.plans.common import PANEL_SQL, RULES_VERSION, exact_mean_sql, materialized_panel, publish_sized, table_folder
from rankwise.session import source_token
from rankwise.sources.catalog import LayeredCatalog
from rankwise.sources.landing import files_identity

REPLY_KEEP = ["prompt_group", "model_name", "requested_at", "finish_reason", "reply_text"]
LAYER = "gold"


def _replies(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_folder(spark, source_dir).read("model_replies")


def parsed_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored parse of a folder's replies, renewed when their files change."""
    identity = files_identity(spark, [table_folder(spark, source_dir).path("model_replies")])
    catalog, name = LayeredCatalog(spark), f"replies_{source_token(source_dir)}"
    fingerprint = f"{identity}:{RULES_VERSION}"
    if catalog.fingerprint(LAYER, name) == fingerprint:
        return catalog.read(LAYER, name)
    return catalog.publish(C.parse_replies(_replies(spark, source_dir), keep=REPLY_KEEP), LAYER, name,
                           "Model replies parsed once per version of their files", fingerprint=fingerprint)


def _reply_columns(parsed: DataFrame) -> DataFrame:
    return parsed.select("reply_id", "status", "picks", "insights", "reasoning")


def reply_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored reply parsed into picks, insights and reasoning, with a
    status of parsed, error or no_reply.  The parse is stored as
    ``gold.parsed_replies`` and the stored table is returned."""
    stored = store_parsed(spark, source_dir)
    return _reply_columns(stored)


def store_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return LayeredCatalog(spark).publish(
        parsed_replies(spark, source_dir), LAYER, "parsed_replies",
        "Model replies parsed once into picks, insights and reasoning, with a status")


def validated_picks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Picked names that exist in the panel, in reply order, repeats kept."""
    return C.validated_picks(parsed_replies(spark, source_dir), materialized_panel(spark, source_dir))


def unmatched_picks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Picked names matching no panel area, flagged if a loose match exists."""
    return C.unmatched_picks(parsed_replies(spark, source_dir), materialized_panel(spark, source_dir))


def numbered_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each parsed reply's insights as numbered rows, stamped with the model,
    stored as ``gold.numbered_insights`` (also when there are none)."""
    return LayeredCatalog(spark).publish(
        C.number_insights(parsed_replies(spark, source_dir), _replies(spark, source_dir)), LAYER, "numbered_insights",
        "Model insights numbered in reply order")


def insight_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """The panel areas that each insight names, how often, and whether its reply picked them,
    so that its claims can be checked against their figures."""
    parsed, panel = parsed_replies(spark, source_dir), materialized_panel(spark, source_dir)
    insights = C.number_insights(parsed, _replies(spark, source_dir))
    picked = C.validated_picks(parsed, panel).select("reply_id", "country", F.lit(True).alias("picked")).distinct()
    found = mentions(insights, "insight", ["reply_id", "rank"], panel, "country")
    linked = found.join(picked, ["reply_id", "country"], "left").select(
        "reply_id", "rank", "country", "n_mentions", F.coalesce("picked", F.lit(False)).alias("picked"))
    return publish_sized(spark, source_dir, linked, LAYER, f"insight_areas_{source_token(source_dir)}",
                         "Panel areas that each model insight names")


def _curated(spark: SparkSession, source_dir: str, parsed: DataFrame | None = None) -> DataFrame:
    parsed = parsed if parsed is not None else parsed_replies(spark, source_dir)
    return C.curate(parsed, materialized_panel(spark, source_dir), _replies(spark, source_dir))


def curation_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reply: picks, matched picks, curated rows and insights."""
    return C.reply_coverage(parsed_replies(spark, source_dir), _replies(spark, source_dir),
                            materialized_panel(spark, source_dir))


def model_reply_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per model: replies parsed, unreadable, missing, cut off and empty."""
    return C.reply_quality(parsed_replies(spark, source_dir))


def curated_top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: the ten curated areas with the highest average score."""
    return C.curated_top_entities(_curated(spark, source_dir))


def curated_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: score of each curated area per year."""
    return C.curated_trends(_curated(spark, source_dir))


def curated_factor_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: yearly means of five factors over the curated areas."""
    return C.curated_factor_averages(_curated(spark, source_dir))


def curated_country_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: the number of distinct curated areas (one row)."""
    return C.curated_entity_count(_curated(spark, source_dir))


def insights_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: the model's insights in reply order."""
    return C.insights_list(numbered_insights(spark, source_dir))


def store_curation(spark: SparkSession, replies: DataFrame, panel: DataFrame,
                   prefix: str = "") -> DataFrame:
    """Parse stored replies once, then publish the curation tables.

    Tables (schema ``gold``, names prefixed by ``prefix``): ``parsed_replies``,
    ``reply_quarantine`` (error and missing replies with their reason),
    ``ai_curated`` and ``ai_insights``.  The curated and insight tables are
    replaced only after every reply has been parsed and stored, and both
    derive from that stored parse: without a readable reply both are empty.
    Returns the stored curated table.
    """
    catalog = LayeredCatalog(spark)
    parsed = catalog.publish(
        C.parse_replies(replies, keep=REPLY_KEEP), LAYER, f"{prefix}parsed_replies",
        "Model replies parsed once into picks, insights and reasoning, with a status")
    quarantine = parsed.where(F.col("status") != C.PARSED).select(
        "reply_id", "model_name", "requested_at", F.col("status").alias("reason"), "reply_text")
    catalog.publish(quarantine, LAYER, f"{prefix}reply_quarantine",
                    "Model replies that could not be read, with the reason")
    curated = catalog.publish(C.curate(parsed, panel, replies), LAYER, f"{prefix}ai_curated",
                              "Every panel row of each area validly picked by a model reply")
    catalog.publish(C.number_insights(parsed, replies), LAYER, f"{prefix}ai_insights",
                    "Model insights numbered in reply order, with the model that wrote them")
    return curated


def curation_from_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turn the stored model replies into the curated table: every panel row
    of each validly picked area, once per reply, with the picking model.
    Also stores the parse, the insights and the quarantine."""
    return store_curation(spark, _replies(spark, source_dir), materialized_panel(spark, source_dir))


def curated_pick_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per validly picked area: how many replies picked it, for which prompt
    groups, by how many models, and whether every readable model did."""
    parsed = parsed_replies(spark, source_dir)
    models = parsed.where(F.col("status") == C.PARSED).agg(F.count_distinct("model_name")).first()[0]
    picks = C.validated_picks(parsed, materialized_panel(spark, source_dir)).select("reply_id", "country").distinct()
    return (picks.join(parsed.select("reply_id", "prompt_group", "model_name"), "reply_id").groupBy("country")
            .agg(F.count_distinct("reply_id").alias("n_replies"),
                 F.sort_array(F.collect_set("prompt_group")).alias("prompt_groups"),
                 F.count_distinct("model_name").alias("n_models"))
            .withColumn("every_model", F.col("n_models") == F.lit(models)))


def curation_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the stored replies as successive runs, one per reply.

    A readable reply replaces what its prompt group holds; a failed one changes
    nothing. ``gold.replayed_replies`` holds each group's picks and insights in
    one row, so both change together; ``gold.replay_unchanged`` lists the runs
    that changed nothing. Returns the panel rows of the picks that stand.
    """
    catalog, parsed = LayeredCatalog(spark), parsed_replies(spark, source_dir)
    catalog.publish(parsed.where(F.col("status") != C.PARSED).select("prompt_group", "reply_id", "requested_at", "status"),
                    LAYER, "replay_unchanged", "Model runs that changed no stored picks, with their status")
    run = F.struct("requested_at", "reply_id", "model_name", "status", "picks", "insights")
    last = parsed.where(F.col("status") == C.PARSED).groupBy("prompt_group").agg(F.max(run).alias("run"))
    kept = catalog.publish(last.select("prompt_group", "run.*"), LAYER, "replayed_replies",
                           "Picks and insights of the last readable reply of each prompt group")
    rows = C.curate(kept, materialized_panel(spark, source_dir), kept)
    return kept.select("prompt_group", "reply_id", "requested_at").join(rows, "reply_id").select(
        "prompt_group", "reply_id", "requested_at", *[c for c in rows.columns if c != "reply_id"])


DASHBOARD = {
    "ds_top_countries": ("Ten curated areas with the highest average score", C.curated_top_entities),
    "ds_trends": ("Score of each curated area per year", C.curated_trends),
    "ds_factors": ("Yearly averages of five factors over curated areas", C.curated_factor_averages),
    "ds_count": ("Number of distinct curated areas", C.curated_entity_count),
}


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the curation tables, then store the five dashboard datasets.

    All five read the same version of the curated and insight tables (the
    table locations are resolved once).  Returns one row per dataset with its
    stored row count.
    """
    catalog = LayeredCatalog(spark)
    curation_from_replies(spark, source_dir)
    curated = catalog.read(LAYER, "ai_curated")
    insights = catalog.read(LAYER, "ai_insights")
    counts = []
    for name, (comment, build) in DASHBOARD.items():
        stored = catalog.publish(build(curated), LAYER, name, comment)
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), "row_count"))
    stored = catalog.publish(C.insights_list(insights), LAYER, "ds_insights", "Model insights in reply order")
    counts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("ds_insights").alias("dataset"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---- Expected-result SQL (DuckDB) ------------------------------------------

_WS = r"[\t\n\x{0B}\f\r \x{85}\p{Z}]"

PARSED_REPLIES_SQL = rf"""
WITH s1 AS (
  SELECT *, regexp_replace(reply_text, '^{_WS}+|{_WS}+\z', '', 'g') AS t1 FROM model_replies),
s2 AS (
  SELECT *, regexp_replace(regexp_replace(t1, '(?m)^```(?:json)?[^\S\n]*(?:\n|\z)', '', 'g'),
                           '^{_WS}+|{_WS}+\z', '', 'g') AS t2 FROM s1),
s3 AS (SELECT *, '[' || regexp_extract(t2, '(?s)\{{.*\}}') || ']' AS w,
              regexp_extract(t2, '(?s)\{{.*\}}') AS span FROM s2),
s4 AS (SELECT *, CASE WHEN span <> '' AND json_valid(w) AND json_array_length(w) = 1
                       AND len(json_keys(json_extract(w, '$[0]')))
                           = len(list_distinct(json_keys(json_extract(w, '$[0]'))))
                      THEN json_extract(w, '$[0]') END AS obj FROM s3)
SELECT reply_id, prompt_group, model_name, finish_reason,
  CASE WHEN reply_text IS NULL THEN 'no_reply' WHEN obj IS NULL THEN 'error' ELSE 'parsed' END AS status,
  CASE WHEN obj IS NOT NULL THEN
    CASE WHEN json_type(obj, '$.important_countries') = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(json_extract(obj, '$.important_countries[*]'),
                                                    lambda x: json_type(x) = 'VARCHAR')), true)
         THEN json_extract_string(obj, '$.important_countries[*]') ELSE []::VARCHAR[] END END AS picks,
  CASE WHEN obj IS NOT NULL THEN
    CASE WHEN json_type(obj, '$.key_insights') = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(json_extract(obj, '$.key_insights[*]'),
                                                    lambda x: json_type(x) = 'VARCHAR')), true)
         THEN json_extract_string(obj, '$.key_insights[*]') ELSE []::VARCHAR[] END END AS insights,
  CASE WHEN obj IS NOT NULL THEN
    CASE WHEN json_type(obj, '$.reasoning') = 'VARCHAR' THEN json_extract_string(obj, '$.reasoning')
         ELSE 'N/A' END END AS reasoning
FROM s4
"""

REPLY_PARSE_SQL = f"SELECT reply_id, status, picks, insights, reasoning FROM ({PARSED_REPLIES_SQL})"

_CURATION_CTES = f"""
WITH panel AS ({PANEL_SQL}),
parsed AS ({PARSED_REPLIES_SQL}),
picks AS (SELECT reply_id, CAST(generate_subscripts(picks, 1) AS INTEGER) AS position,
                 unnest(picks) AS name FROM parsed WHERE status = 'parsed'),
valid AS (SELECT reply_id, position, name AS country FROM picks
          WHERE name IN (SELECT country FROM panel)),
curated AS (SELECT v.reply_id, p.*, r.model_name AS selected_by
            FROM (SELECT DISTINCT reply_id, country FROM valid) v
            JOIN panel p ON p.country = v.country
            JOIN model_replies r ON r.reply_id = v.reply_id),
cur AS (SELECT DISTINCT year, country, happiness_rank, happiness_score, gdp_per_capita, social_support,
               health, freedom, generosity, corruption FROM curated),
insights AS (SELECT reply_id, CAST(generate_subscripts(insights, 1) AS BIGINT) AS rank,
                    unnest(insights) AS insight, model_name AS llm_model
             FROM parsed WHERE status = 'parsed')
"""

CURATED_PICK_FREQUENCY_SQL = _CURATION_CTES + """
SELECT country, count(DISTINCT reply_id) AS n_replies,
  coalesce(list_sort(list(DISTINCT prompt_group) FILTER (WHERE prompt_group IS NOT NULL)), []) AS prompt_groups,
  count(DISTINCT model_name) AS n_models,
  count(DISTINCT model_name) = (SELECT count(DISTINCT model_name) FROM parsed WHERE status = 'parsed') AS every_model
FROM valid JOIN parsed USING (reply_id) GROUP BY country
"""

CURATION_REPLAY_SQL = _CURATION_CTES + """,
last AS (SELECT p.prompt_group, p.reply_id, r.requested_at
         FROM parsed p JOIN model_replies r ON r.reply_id = p.reply_id WHERE p.status = 'parsed'
         QUALIFY row_number() OVER (PARTITION BY p.prompt_group ORDER BY r.requested_at DESC, p.reply_id DESC) = 1)
SELECT l.prompt_group, l.reply_id, l.requested_at, c.* EXCLUDE (reply_id)
FROM last l JOIN curated c ON c.reply_id = l.reply_id
"""

VALIDATED_PICKS_SQL = _CURATION_CTES + "SELECT * FROM valid"

UNMATCHED_PICKS_SQL = _CURATION_CTES + """
SELECT reply_id, position, name,
       lower(trim(name, ' ')) IN (SELECT lower(trim(country, ' ')) FROM panel) AS near_match
FROM picks WHERE name NOT IN (SELECT country FROM panel)
"""

NUMBERED_INSIGHTS_SQL = _CURATION_CTES + "SELECT * FROM insights"

CURATION_FROM_REPLIES_SQL = _CURATION_CTES + "SELECT * FROM curated"

CURATION_COVERAGE_SQL = _CURATION_CTES + """
SELECT p.reply_id, p.prompt_group, p.status,
  CAST(CASE WHEN p.status = 'parsed' THEN len(p.picks) ELSE 0 END AS BIGINT) AS n_picks,
  (SELECT count(*) FROM valid v WHERE v.reply_id = p.reply_id) AS n_valid_picks,
  (SELECT count(*) FROM curated c WHERE c.reply_id = p.reply_id) AS n_curated_rows,
  (SELECT count(*) FROM insights i WHERE i.reply_id = p.reply_id) AS n_insights
FROM parsed p
"""

MODEL_REPLY_QUALITY_SQL = f"""
SELECT model_name, count(*) AS n_replies,
  count(*) FILTER (WHERE status = 'parsed') AS n_parsed,
  count(*) FILTER (WHERE status = 'error') AS n_error,
  count(*) FILTER (WHERE status = 'no_reply') AS n_no_reply,
  count(*) FILTER (WHERE finish_reason = 'length') AS n_cut_off,
  count(*) FILTER (WHERE status = 'parsed' AND len(picks) = 0 AND len(insights) = 0) AS n_empty
FROM ({PARSED_REPLIES_SQL}) GROUP BY model_name
"""

CURATED_TOP_COUNTRIES_SQL = _CURATION_CTES + f"""
SELECT country, avg_score FROM (
  SELECT country, {exact_mean_sql('happiness_score')} AS avg_score FROM cur GROUP BY country)
ORDER BY avg_score DESC, country LIMIT 10
"""

CURATED_TRENDS_SQL = _CURATION_CTES + "SELECT year, country, happiness_score FROM cur ORDER BY year, country"

CURATED_FACTOR_AVERAGES_SQL = _CURATION_CTES + "SELECT year, " + ", ".join(
    f"{exact_mean_sql(f)} AS {f}" for f in
    ("gdp_per_capita", "social_support", "health", "freedom", "generosity")) + \
    " FROM cur GROUP BY year ORDER BY year"

CURATED_COUNTRY_COUNT_SQL = _CURATION_CTES + "SELECT count(DISTINCT country) AS n_countries FROM cur"

INSIGHTS_LIST_SQL = _CURATION_CTES + "SELECT reply_id, rank, insight FROM insights ORDER BY reply_id, rank"

DASHBOARD_REFRESH_SQL = _CURATION_CTES + """
SELECT 'ds_top_countries' AS dataset, CAST(least(count(DISTINCT country), 10) AS BIGINT) AS row_count FROM cur
UNION ALL SELECT 'ds_trends', count(*) FROM cur
UNION ALL SELECT 'ds_factors', count(DISTINCT year) FROM cur
UNION ALL SELECT 'ds_count', 1
UNION ALL SELECT 'ds_insights', (SELECT count(*) FROM insights)
"""
