"""Silver allergy and Gold adverse-drug-event (ADE) marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinarc.functions.columns import blank_to_null, csv_ts, month_start
from clinarc.operators.silver import resolve_mpi
from clinarc.operators.temporal import epoch_micros

ALLERGY_COLUMNS = ("mpi_id", "patient_source_id", "event_dt", "code", "display", "category", "severity",
                   "reaction_text", "source_system")
SILVER_ALLERGY_COLUMNS = ALLERGY_COLUMNS + ("standard_display", "display_group")

# Allergen component prefixes (lower-case) and the group they belong to.
DISPLAY_GROUPS = (
    (("der f", "der p"), "house dust mite"),
    (("ara h",), "peanut"),
    (("can f", "fel d"), "animal dander"),
    (("jug r", "che a"), "tree nut"),
    (("pen n",), "mold"),
)
# Pattern rules of the HL7 allergen standardization (note: no rule for Fel d).
STANDARDIZE_RULES = (
    (("der f", "der p"), "house dust mite"),
    (("ara h",), "peanut"),
    (("can f",), "animal dander"),
    (("jug r", "che a"), "tree nut"),
    (("pen n",), "mold"),
)
GENERIC_ALLERGY_DISPLAY = "Allergy to substance (finding)"

# Drug names whose presence in an allergen marks a drug event.
DRUG_NAMES = ("AMOXICILLIN", "PENICILLIN", "IBUPROFEN", "ASPIRIN", "METFORMIN", "LISINOPRIL", "ATORVASTATIN",
              "WARFARIN", "CODEINE")
DRUG_CATEGORIES = ("DRUG ALLERGY", "MEDICATION", "MISCELLANEOUS CONTRAINDICATION")
# The shorter drug-name list of the Silver-level adverse-reaction proxy.
SILVER_DRUG_NAMES = ("AMOXICILLIN", "PENICILLIN", "IBUPROFEN", "ASPIRIN", "METFORMIN", "LISINOPRIL", "ATORVASTATIN")
SEVERITY_BUCKETS = ("SEVERE", "MODERATE", "MILD")

_SEMANTIC_TAGS = r" \(substance\)| \(organism\)| \(finding\)"


def strip_semantic_tags(text: Column) -> Column:
    """Lower-case text without ' (substance)', ' (organism)', ' (finding)', ends trimmed."""
    return F.trim(F.regexp_replace(F.lower(text), _SEMANTIC_TAGS, ""))


def _prefix_rules(text: Column, rules, default: Column) -> Column:
    expr = None
    for prefixes, value in rules:
        cond = None
        for p in prefixes:
            c = text.startswith(p)
            cond = c if cond is None else cond | c
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(default)


def allergy_canonical(al1: DataFrame, csv_allergies: DataFrame, ccda_allergies: DataFrame,
                      lookup: DataFrame) -> DataFrame:
    """Allergy records of each feed in one shape with master patient ID and event time."""
    h = al1.withColumn("_pid", blank_to_null(F.col("patient_id")))
    h = resolve_mpi(h, lookup, "HL7", "_pid",
                    fallback=F.coalesce(F.concat(F.lit("MPI-HL7-"), F.col("_pid")), F.lit("MPI-UNKNOWN")))
    hl7 = h.select(
        "mpi_id", F.col("_pid").alias("patient_source_id"), F.col("id_dt_ts").alias("event_dt"),
        F.col("allergen_code").alias("code"), F.col("allergen_text").alias("display"),
        F.col("allergy_type_desc").alias("category"), F.col("severity_desc").alias("severity"),
        F.col("reaction_list").alias("reaction_text"), F.lit("HL7").alias("source_system"),
    )
    c = resolve_mpi(csv_allergies, lookup, "CSV", "patient",
                    fallback=F.concat(F.lit("MPI-CSV-"), F.col("patient")))
    csv = c.select(
        "mpi_id", F.col("patient").alias("patient_source_id"), csv_ts(F.col("start")).alias("event_dt"),
        "code", F.col("description").alias("display"),
        F.coalesce(F.col("type"), F.col("category")).alias("category"),
        F.lit(None).cast("string").alias("severity"), F.col("description1").alias("reaction_text"),
        F.lit("CSV").alias("source_system"),
    )
    pid = blank_to_null(F.col("patient_id"))
    cda = ccda_allergies.select(
        F.coalesce(pid, F.lit("MPI-CCDA-UNKNOWN")).alias("mpi_id"), pid.alias("patient_source_id"),
        F.col("start_iso").alias("event_dt"), F.col("substance_code").alias("code"),
        F.col("substance_desc").alias("display"), F.lit("UNKNOWN").alias("category"),
        F.lit(None).cast("string").alias("severity"), F.col("reaction_desc").alias("reaction_text"),
        F.lit("CCDA").alias("source_system"),
    )
    u = hl7.unionByName(csv).unionByName(cda)
    return u.select(*[blank_to_null(F.col(c)).alias(c) if c != "event_dt" else F.col(c) for c in ALLERGY_COLUMNS])


def allergy_normalize(canonical: DataFrame) -> DataFrame:
    """HL7 and CSV allergy rows with standard display, allergen group, and category
    and severity buckets."""
    rows = canonical.where(F.col("source_system").isin("HL7", "CSV"))
    sd = strip_semantic_tags(F.col("display"))
    cat = F.lower(F.col("category"))
    sev = F.lower(F.col("severity"))
    return rows.select(
        "mpi_id", "patient_source_id", "event_dt", "code", "display",
        F.when(cat.contains("medic") | cat.contains("drug"), "MEDICATION").when(cat.contains("food"), "FOOD")
        .when(cat.contains("env"), "ENVIRONMENT").otherwise(F.upper(F.col("category"))).alias("category"),
        F.when(sev.startswith("sev"), "SEVERE").when(sev.startswith("mod"), "MODERATE")
        .when(sev.startswith("mild"), "MILD").alias("severity"),
        "reaction_text", "source_system",
        sd.alias("standard_display"),
        _prefix_rules(sd, DISPLAY_GROUPS, sd).alias("display_group"),
    )


def _nulls_last(*cols: str) -> list[Column]:
    out = []
    for c in cols:
        out += [F.col(c).isNull(), F.col(c)]
    return out


def silver_allergy(normalized: DataFrame, canonical: DataFrame) -> DataFrame:
    """Normalized HL7/CSV rows plus C-CDA rows; one row per (mpi_id, code, event_dt,
    source_system), the smallest by standard_display, category, severity,
    reaction_text, patient_source_id (NULLs last)."""
    cda = canonical.where(F.col("source_system") == "CCDA").select(
        *ALLERGY_COLUMNS, F.col("display").alias("standard_display"),
        F.lit(None).cast("string").alias("display_group"))
    u = normalized.select(*SILVER_ALLERGY_COLUMNS).unionByName(cda)
    keys = ["mpi_id", "code", "event_dt", "source_system"]
    order = F.struct(*_nulls_last("standard_display", "category", "severity", "reaction_text",
                                  "patient_source_id", "display", "display_group"))
    rest = [c for c in SILVER_ALLERGY_COLUMNS if c not in keys]
    return u.groupBy(*keys).agg(F.min_by(F.struct(*rest), order).alias("_r")).select(
        *keys, "_r.*").select(*SILVER_ALLERGY_COLUMNS)


def allergen_standardize(al1: DataFrame, allergen_lookup: DataFrame) -> DataFrame:
    """HL7 allergen text -> standard display and code: the lookup table (case- and
    blank-insensitive, smallest entry on ties), then prefix rules, then a generic
    default.  The lookup is a small reference table; AQE broadcasts it when its
    runtime size is under the broadcast threshold and shuffles otherwise."""
    lk = allergen_lookup.groupBy(F.lower(F.trim(F.col("iuis_code_text"))).alias("_k")).agg(
        F.min_by(F.struct("normalized_display", "standard_system", "standard_code"), F.col("iuis_code_text"))
        .alias("_m"))
    a = al1.withColumn("_k", F.lower(F.trim(F.col("allergen_text"))))
    j = a.join(lk, "_k", "left")
    rule = _prefix_rules(F.lower(F.col("allergen_text")), STANDARDIZE_RULES, F.lit(GENERIC_ALLERGY_DISPLAY))
    return j.select(
        "set_id", "filename", "file_row_number", "allergen_text",
        F.coalesce(F.col("_m.normalized_display"), rule).alias("normalized_display"),
        F.col("_m.standard_system").alias("standard_system"),
        F.col("_m.standard_code").alias("standard_code"),
    )


# ---------------------------------------------------------------- ADE marts


def ade_events(allergy: DataFrame) -> DataFrame:
    """Dated allergy rows with severity bucket, normalized agent and drug flag;
    one row per (patient, day, agent): the latest, ties by source, code, display."""
    sev = F.upper(F.col("severity"))
    agent = F.regexp_replace(
        F.upper(F.coalesce(F.col("standard_display"), F.col("display_group"), F.col("code"), F.lit("UNKNOWN"))),
        r"\s*\((SUBSTANCE|ORGANISM|FINDING)\)\s*", "")
    sd_up = F.upper(F.col("standard_display"))
    drug_name = None
    for d in DRUG_NAMES:
        c = sd_up.contains(d)
        drug_name = c if drug_name is None else drug_name | c
    is_drug = F.upper(F.col("category")).isin(*DRUG_CATEGORIES) | F.coalesce(drug_name, F.lit(False))
    rows = allergy.where(F.col("event_dt").isNotNull()).select(
        "mpi_id", "event_dt", "code", "standard_display", "display_group", "category",
        F.when(sev.isin(*SEVERITY_BUCKETS), sev).otherwise("UNKNOWN").alias("severity_bkt"),
        agent.alias("agent_norm"),
        F.when(F.coalesce(is_drug, F.lit(False)), 1).otherwise(0).alias("is_drug_event"),
        "source_system",
    )
    keys = ["mpi_id", F.col("event_dt").cast("date").alias("_day"), "agent_norm"]
    order = F.struct(F.col("event_dt").isNull(), -epoch_micros(F.col("event_dt")),
                     *_nulls_last("source_system", "code", "standard_display", "display_group", "category",
                                  "severity_bkt"))
    cols = [c for c in rows.columns if c not in ("mpi_id", "agent_norm")]
    return rows.groupBy(*keys).agg(F.min_by(F.struct(*cols), order).alias("_r")).select(
        "mpi_id", "_r.event_dt", "_r.code", "_r.standard_display", "_r.display_group", "_r.category",
        "_r.severity_bkt", "agent_norm", "_r.is_drug_event", "_r.source_system")


def silver_adr_proxy(allergy: DataFrame) -> DataFrame:
    """Silver-level adverse drug reaction proxy: dated Silver allergy rows whose
    category is a drug category or whose standard display names one of
    :data:`SILVER_DRUG_NAMES` anywhere (all columns kept)."""
    names = F.upper(F.col("standard_display")).rlike("|".join(SILVER_DRUG_NAMES))
    drug = F.upper(F.col("category")).isin(*DRUG_CATEGORIES) | F.coalesce(names, F.lit(False))
    return allergy.where(F.col("event_dt").isNotNull() & F.coalesce(drug, F.lit(False)))


def ade_drug_events(events: DataFrame) -> DataFrame:
    """Adverse drug events only."""
    return events.where(F.col("is_drug_event") == 1)


def ade_monthly(events: DataFrame, allergy: DataFrame) -> DataFrame:
    """Per month: distinct agents (drug, all) and distinct patients seen in Silver allergy."""
    ev = events.groupBy(month_start(F.col("event_dt")).alias("period_month")).agg(
        F.count_distinct(F.when(F.col("is_drug_event") == 1, F.col("agent_norm"))).alias("ade_events_drug"),
        F.count_distinct("agent_norm").alias("ade_events_all"),
    )
    members = allergy.where(F.col("event_dt").isNotNull()).groupBy(
        month_start(F.col("event_dt")).alias("period_month")).agg(F.count_distinct("mpi_id").alias("members_obs"))
    return ev.join(members, "period_month").select("period_month", "ade_events_drug", "ade_events_all",
                                                   "members_obs")


def per_100(num: Column, den: Column) -> Column:
    """num / den * 100 rounded half away from zero to 2 decimals (in decimal
    arithmetic, then double); NULL when den is 0."""
    v = num.cast("decimal(20,0)") * 100 / den.cast("decimal(20,0)")
    return F.when(den != 0, F.round(v, 2).cast("double"))


def ade_rate_monthly(monthly: DataFrame) -> DataFrame:
    """Monthly ADE rates per 100 observed patients."""
    return monthly.select(
        "period_month", "ade_events_drug", "ade_events_all", "members_obs",
        per_100(F.col("ade_events_drug"), F.col("members_obs")).alias("ade_per_100_drug"),
        per_100(F.col("ade_events_all"), F.col("members_obs")).alias("ade_per_100_all"),
    )


def ade_patient_history(drug: DataFrame, as_of: Column) -> DataFrame:
    """Per patient: first and last drug-event dates, totals by severity, distinct
    agents and days since the last event (relative to ``as_of``)."""
    d = F.col("event_dt").cast("date")
    out = drug.groupBy("mpi_id").agg(
        F.min(d).alias("first_ade_date"), F.max(d).alias("last_ade_date"),
        F.count(F.lit(1)).alias("total_ade_events"),
        *[F.count_if(F.col("severity_bkt") == s).alias(f"total_{s.lower()}_ade") for s in SEVERITY_BUCKETS],
        F.count_distinct("agent_norm").alias("distinct_agents"),
    )
    return out.withColumn("days_since_last_ade", F.datediff(as_of.cast("date"), F.col("last_ade_date")))


def ade_patient_month(events: DataFrame) -> DataFrame:
    """Per patient and month: drug, all and per-severity event counts."""
    return events.groupBy("mpi_id", month_start(F.col("event_dt")).alias("period_month")).agg(
        F.count_if(F.col("is_drug_event") == 1).alias("drug_events"),
        F.count(F.lit(1)).alias("all_events"),
        *[F.count_if(F.col("severity_bkt") == s).alias(f"{s.lower()}_events") for s in SEVERITY_BUCKETS],
    )


def ade_top_agents(drug: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent drug-event agents (ties by name), ranked 1..k.

    A global top-k: each partition keeps its own best ``k`` before the final merge."""
    counts = drug.groupBy("agent_norm").agg(F.count(F.lit(1)).alias("event_count"))
    top = counts.orderBy(F.col("event_count").desc(), F.col("agent_norm").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("event_count").desc(), F.col("agent_norm").asc_nulls_last())
    return top.select("agent_norm", "event_count", F.row_number().over(w).cast("int").alias("agent_rank"))


def ade_patient_top_agents(drug: DataFrame, k: int = 5) -> DataFrame:
    """Each patient's ``k`` most frequent drug-event agents with rank."""
    counts = drug.groupBy("mpi_id", "agent_norm").agg(F.count(F.lit(1)).alias("event_count"))
    w = Window.partitionBy("mpi_id").orderBy(F.col("event_count").desc(), F.col("agent_norm").asc_nulls_last())
    return counts.withColumn("agent_rank", F.row_number().over(w).cast("int")).where(F.col("agent_rank") <= k)


def ade_source_mix(events: DataFrame) -> DataFrame:
    return events.groupBy(month_start(F.col("event_dt")).alias("period_month"), "source_system").agg(
        F.count(F.lit(1)).alias("event_count"))


def ade_severity_mix(events: DataFrame) -> DataFrame:
    return events.groupBy(month_start(F.col("event_dt")).alias("period_month"), "severity_bkt").agg(
        F.count(F.lit(1)).alias("event_count"))


def ade_summary(history: DataFrame, rates: DataFrame, top: DataFrame) -> DataFrame:
    """Patient history with the population rates of the last event's month and
    the patient's top agents in rank order."""
    r = rates.select(F.col("period_month").alias("_m"), "ade_per_100_drug", "ade_per_100_all")
    t = top.groupBy(F.col("mpi_id").alias("_p")).agg(
        F.array_sort(F.collect_list(F.struct("agent_rank", "agent_norm"))).alias("_t"))
    h = history.withColumn("_lm", F.trunc(F.col("last_ade_date"), "month"))
    j = h.join(r, h["_lm"] == r["_m"], "left").join(t, h["mpi_id"] == t["_p"], "left")
    return j.select(
        "mpi_id", "first_ade_date", "last_ade_date", "total_ade_events", "distinct_agents", "days_since_last_ade",
        "ade_per_100_drug", "ade_per_100_all",
        F.coalesce(F.transform(F.col("_t"), lambda x: x["agent_norm"]), F.array().cast("array<string>"))
        .alias("top_agents"),
    )


# Reference statement of allergen_standardize for an SQL engine with the raw
# tables registered as ``hl7_lines`` and ``allergen_lookup``.
ALLERGEN_STANDARDIZE_SQL = r"""
WITH d AS (
  SELECT DISTINCT filename, CAST(file_row_number AS BIGINT) AS file_row_number,
         regexp_replace(line, '\r$', '') AS line, load_ts FROM hl7_lines
), a AS (
  SELECT filename, file_row_number, split_part(line, '|', 2) AS set_id,
         split_part(split_part(line, '|', 4), '^', 2) AS allergen_text
  FROM d WHERE split_part(line, '|', 1) = 'AL1'
), k AS (
  SELECT lower(trim(iuis_code_text)) AS k,
         arg_min(normalized_display, iuis_code_text) AS normalized_display,
         arg_min(standard_system, iuis_code_text) AS standard_system,
         arg_min(standard_code, iuis_code_text) AS standard_code
  FROM allergen_lookup GROUP BY 1
)
SELECT a.set_id, a.filename, a.file_row_number, a.allergen_text,
       coalesce(k.normalized_display,
         CASE WHEN lower(a.allergen_text) LIKE 'der f%' OR lower(a.allergen_text) LIKE 'der p%' THEN 'house dust mite'
              WHEN lower(a.allergen_text) LIKE 'ara h%' THEN 'peanut'
              WHEN lower(a.allergen_text) LIKE 'can f%' THEN 'animal dander'
              WHEN lower(a.allergen_text) LIKE 'jug r%' OR lower(a.allergen_text) LIKE 'che a%' THEN 'tree nut'
              WHEN lower(a.allergen_text) LIKE 'pen n%' THEN 'mold'
              ELSE 'Allergy to substance (finding)' END) AS normalized_display,
       k.standard_system, k.standard_code
FROM a LEFT JOIN k ON lower(trim(a.allergen_text)) = k.k
"""
