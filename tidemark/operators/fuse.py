"""Typing, conforming, adapting and fusing site sources into one site table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.functions import contains_token, parse_double, parse_whole


def coerce_sites(df: DataFrame) -> DataFrame:
    """Cast site columns present in ``df`` to contract types; others pass through.

    Numeric text that is not a plain number becomes NULL; whole-number columns
    accept '25.0' but not '25.5'. Text columns are kept exactly as stored.
    """
    exprs = {}
    for name in C.DOUBLE_COLUMNS:
        if name in df.columns:
            exprs[name] = parse_double(name)
    for name in C.WHOLE_COLUMNS:
        if name in df.columns:
            exprs[name] = parse_whole(name)
    return df.withColumns(exprs) if exprs else df


def conform_columns(df: DataFrame, leading: list[str] | None = None) -> DataFrame:
    """Contract columns in schema order; absent ones are typed NULLs, extras dropped."""
    cols: list[Column] = [F.col(c) for c in (leading or [])]
    for name, dtype in C.SITE_COLUMNS:
        if name in df.columns:
            cols.append(F.col(name).cast(dtype))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def fill_unknown_sediment(df: DataFrame, value: str = "unknown") -> DataFrame:
    return df.withColumn("sediment_type", F.coalesce(F.col("sediment_type"), F.lit(value)))


def carbon_gap(notes: str = "notes", target: str = C.TARGET) -> Column:
    """Gap: notes hold 'CARBON_GAP:' (colon included, case-sensitive) or no target."""
    return contains_token(notes, C.CARBON_GAP_TOKEN) | F.col(target).isNull()


def flag_gaps(df: DataFrame) -> DataFrame:
    return df.withColumn("is_carbon_gap", carbon_gap())


def note_flags(df: DataFrame) -> DataFrame:
    """One boolean per data-gap token, plus the carbon-gap flag."""
    flags = {name: contains_token("notes", token) for name, token in C.NOTE_TOKENS.items()}
    return df.withColumns(flags).withColumn(
        "is_carbon_gap", F.col("has_carbon_gap") | F.col(C.TARGET).isNull()
    )


def typed_site_records(raw: DataFrame) -> DataFrame:
    """Seed records typed to the contract, keeping ``record_no`` first."""
    return conform_columns(coerce_sites(raw), leading=["record_no"])


def load_site_records(raw: DataFrame) -> DataFrame:
    """Typed seed table: unknown sediment filled and carbon gaps flagged; no row dropped."""
    return typed_site_records(raw).transform(fill_unknown_sediment).transform(flag_gaps)


def append_provenance(current: Column, label: str) -> Column:
    """Stored provenance (NULL read as empty) followed by '; <label>'."""
    return F.concat(F.coalesce(current, F.lit("")), F.lit("; " + label))


def adapt_source(
    raw: DataFrame,
    label: str,
    where: Column | None = None,
    constants: dict | None = None,
) -> DataFrame:
    """Filter a survey source, stamp constants and provenance, and conform it."""
    df = raw if where is None else raw.where(where)
    ds = F.col("data_source") if "data_source" in df.columns else F.lit(None).cast("string")
    df = coerce_sites(df).withColumn("data_source", append_provenance(ds, label))
    for name, value in (constants or {}).items():
        dtype = dict(C.SITE_COLUMNS)[name]
        df = df.withColumn(name, F.lit(value).cast(dtype))
    return conform_columns(df, leading=["record_no"])


def adapt_core_surveys(raw: DataFrame, label: str = C.CORE_SURVEY_LABEL) -> DataFrame:
    """Seagrass cores only (Ecosystem exactly 'SG'), as academic eelgrass sites."""
    return adapt_source(
        raw,
        label,
        where=F.col("Ecosystem") == F.lit("SG"),
        constants={
            "habitat_type": "eelgrass",
            "access_type": "academic",
            "sediment_type": None,
            "sequestration_rate_gCm2yr": None,
        },
    )


def adapt_carbon_surveys(raw: DataFrame, label: str = C.CARBON_SURVEY_LABEL) -> DataFrame:
    """Every sediment-carbon survey row, as open-access sites."""
    return adapt_source(raw, label, constants={"access_type": "open"})


def union_sources(frames: list[tuple[int, DataFrame]]) -> DataFrame:
    """Bag union by column name with a literal source rank; missing columns are NULL."""
    ranked = [df.withColumn("source_rank", F.lit(rank).cast("int")) for rank, df in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), ranked)


def keep_latest(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the greatest ``order`` tuple wins; NULL keys all kept.

    The survivor is chosen by ``max(struct(order..., rest...))`` in a grouped
    aggregate, so the map side pre-reduces every key -- a key holding a third
    of all rows still leaves each task with one row per key before the shuffle.
    Rows without a key get a number of their own instead, so ``df`` is read once.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    return (
        df.withColumn("_alone", F.when(F.col(key).isNull(), F.monotonically_increasing_id()))
        .groupBy(key, "_alone")
        .agg(F.max(F.struct(*order, *rest)).alias("_w"))
        .select(key, "_w.*")
        .select(*df.columns)
    )


def latest_record_per_site(raw: DataFrame) -> DataFrame:
    """Latest seed record per exact site id (highest record_no); id-less rows untouched."""
    return keep_latest(raw.select("record_no", "site_id", "survey_year"), "site_id", ["record_no"])


MERGED_COLUMNS = ["site_id", "source_rank", "record_no"] + [
    c for c in C.SITE_COLUMN_NAMES if c != "site_id"
] + ["is_carbon_gap"]


def all_site_records(
    seed_raw: DataFrame,
    core_raw: DataFrame,
    carbon_raw: DataFrame,
    core_label: str = C.CORE_SURVEY_LABEL,
    carbon_label: str = C.CARBON_SURVEY_LABEL,
    extra: list[tuple[int, DataFrame]] | None = None,
) -> DataFrame:
    """Every record of the seed, the adapted surveys and optional extra ranked frames, typed and flagged."""
    frames = [
        (C.RANK_SEED, typed_site_records(seed_raw)),
        (C.RANK_CORES, adapt_core_surveys(core_raw, core_label)),
        (C.RANK_CARBON, adapt_carbon_surveys(carbon_raw, carbon_label)),
    ] + list(extra or [])
    unified = union_sources(frames).transform(fill_unknown_sediment).transform(flag_gaps)
    return unified.select(*MERGED_COLUMNS, *[c for c in unified.columns if c not in MERGED_COLUMNS])


def merge_site_sources(seed_raw: DataFrame, core_raw: DataFrame, carbon_raw: DataFrame, **options) -> DataFrame:
    """Unified site table: ``all_site_records`` (which takes the ``options``),
    deduplicated per site id with the later source, then the later record, winning."""
    return keep_latest(all_site_records(seed_raw, core_raw, carbon_raw, **options), "site_id", ["source_rank", "record_no"])


def carbon_changes(records: DataFrame) -> DataFrame:
    """Mean carbon density per site and surveyed year, and its yearly change since the site's year before.

    Only measured records with an id and a year count. The window orders a
    site's years, not its records, so a site with very many records is reduced
    before the shuffle.
    """
    years = (
        records.where(~F.col("is_carbon_gap") & F.col("site_id").isNotNull() & F.col("survey_year").isNotNull())
        .groupBy("site_id", "survey_year")
        .agg(F.count(F.lit(1)).alias("n_records"), F.avg(C.TARGET).alias(C.TARGET))
    )
    w = Window.partitionBy("site_id").orderBy("survey_year")
    change = (F.col(C.TARGET) - F.lag(C.TARGET).over(w)) / (F.col("survey_year") - F.lag("survey_year").over(w))
    return years.select("site_id", "survey_year", "n_records", C.TARGET,
                        F.lag("survey_year").over(w).alias("previous_year"), change.alias("change_per_year"))
