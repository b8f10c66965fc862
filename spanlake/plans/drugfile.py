"""Latest-quarter load of the drug-product file.

The file lands as header CSV files, whose columns may come in any order.  A load keeps the latest
(year, quarter) present, renames the columns to the target names, parses
the six dates and the implied-decimal package size, quarantines rows that
break the target's types or lengths, stamps the load time, and publishes
the good rows all-or-nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanlake.functions.codes import as_int, missing_to_null, ts_lit
from spanlake.functions.drug import INTEGER_SHAPE, bad_date, bad_decimal, implied_decimal, parse_us_date
from spanlake.sources.csvfiles import read_header_csv
from spanlake.sources.publish import PublishedTable
from spanlake.sources.tables import read_table

# Landed column -> target column, in file order.
TARGET_NAMES = {
    "ndc": "ndc",
    "labeler_name": "labelerName",
    "drug_category": "drugCategory",
    "termination_date": "terminationDate",
    "unit_type": "unitType",
    "units_per_pkg_size": "unitsPerPkgSize",
    "fda_approval_date": "fdaApprovalDate",
    "market_date": "marketDate",
    "fda_ther_equiv_code": "fdaTherEquivCode",
    "fda_product_name": "fdaProductName",
    "clotting_factor_indicator": "clottingFactorIndicator",
    "pediatric_indicator": "pediatricIndicator",
    "package_size_intro_date": "packageSizeIntroDate",
    "purchased_product_date": "purchasedProductDate",
    "cod_status": "codStatus",
    "fda_appl_no": "fdaApplNo",
    "reactivation_date": "reactivationDate",
    "line_ext_drug_indicator": "lineExtDrugIndicator",
}

DATE_COLUMNS = ["termination_date", "fda_approval_date", "market_date", "package_size_intro_date",
                "purchased_product_date", "reactivation_date"]

# Target text lengths, in characters.
MAX_LENGTHS = {
    "ndc": 11, "labeler_name": 39, "drug_category": 1, "unit_type": 3, "fda_ther_equiv_code": 2,
    "fda_product_name": 70, "clotting_factor_indicator": 1, "pediatric_indicator": 1, "cod_status": 2,
    "fda_appl_no": 7, "line_ext_drug_indicator": 1,
}

UNITS = "units_per_pkg_size"
LOAD_TS = "2024-10-01 00:00:00"


def without_missing(raw: DataFrame) -> DataFrame:
    """Every text column with the missing-value tokens read as null."""
    return raw.select(*[missing_to_null(c).alias(c) for c in raw.columns])


def period_of(df: DataFrame) -> DataFrame:
    return df.withColumn("_year", as_int("year")).withColumn("_quarter", as_int("quarter"))


def latest_period(raw: DataFrame) -> DataFrame:
    """Rows of the greatest year and, within it, the greatest quarter (both must parse).

    The latest period is a one-row global aggregate, joined back as a one-row
    broadcast, so the filter is a map-side pass over the file.
    """
    df = period_of(without_missing(raw))
    valid = df.filter(F.col("_year").isNotNull() & F.col("_quarter").isNotNull())
    latest = valid.agg(F.max(F.struct("_year", "_quarter")).alias("_p")).select(
        F.col("_p._year").alias("_year"), F.col("_p._quarter").alias("_quarter"))
    kept = df.join(F.broadcast(latest), ["_year", "_quarter"], "left_semi")
    return kept.select(*raw.columns)


def _latest_clean(raw: DataFrame) -> DataFrame:
    """``latest_period`` of ``raw``; its text already has missing tokens as null."""
    return latest_period(raw)


def problems(df: DataFrame) -> Column:
    """An array of (column_name, value, problem) for every broken target rule of a row."""
    checks = []
    for c, n in MAX_LENGTHS.items():
        checks.append(F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                                                      F.lit("too long").alias("problem"))))
    for c in DATE_COLUMNS:
        checks.append(F.when(bad_date(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                                                   F.lit("bad date").alias("problem"))))
    checks.append(F.when(bad_decimal(UNITS), F.struct(F.lit(UNITS).alias("column_name"), F.col(UNITS).alias("value"),
                                                      F.lit("not a number").alias("problem"))))
    for c in ("year", "quarter"):
        checks.append(F.when(F.col(c).isNotNull() & ~F.trim(F.col(c)).rlike(INTEGER_SHAPE),
                             F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                                      F.lit("not a number").alias("problem"))))
    checks.append(F.when(F.col("ndc").isNull(), F.struct(F.lit("ndc").alias("column_name"),
                                                         F.lit(None).cast("string").alias("value"),
                                                         F.lit("missing").alias("problem"))))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def conform_to_contract(raw: DataFrame) -> DataFrame:
    """Every distinct (column, value, problem) breaking the target table rules, with its row count."""
    df = without_missing(raw)
    return (df.select(F.explode(problems(df)).alias("p"))
            .groupBy("p.column_name", "p.value", "p.problem").agg(F.count("*").alias("rows")))


def _typed(df: DataFrame, load_ts: str) -> DataFrame:
    cols = []
    for src, dst in TARGET_NAMES.items():
        if src in DATE_COLUMNS:
            cols.append(parse_us_date(src).alias(dst))
        elif src == UNITS:
            cols.append(implied_decimal(src).alias(dst))
        else:
            cols.append(F.col(src).alias(dst))
    return df.select(*cols, ts_lit(load_ts).alias("lastUpdateDate"))


def broken_rules(df: DataFrame) -> list[tuple[str, Column]]:
    """(label, test) for every target rule a kept row can break."""
    rules = [(f"{c} too long", F.coalesce(F.length(c) > n, F.lit(False))) for c, n in MAX_LENGTHS.items()]
    rules += [(f"{c} bad date", bad_date(c)) for c in DATE_COLUMNS]
    rules.append((f"{UNITS} not a number", bad_decimal(UNITS)))
    return rules


def drug_snapshot(raw: DataFrame, load_ts: str = LOAD_TS) -> tuple[DataFrame, DataFrame]:
    """(good typed rows, quarantined rows with their ``reason``) of the latest period."""
    kept = _latest_clean(raw)
    rules = broken_rules(kept)
    reason = F.concat_ws("; ", *[F.when(test, F.lit(label)) for label, test in rules])
    checked = kept.withColumn("reason", reason)
    good = _typed(checked.filter(F.col("reason") == ""), load_ts)
    bad = checked.filter(F.col("reason") != "")
    return good, bad


def load_latest_drug_snapshot(spark: SparkSession, raw: DataFrame, target: str, quarantine: str,
                              load_ts: str = LOAD_TS) -> int:
    """Quarantine bad rows, stage the good ones and replace ``target`` all-or-nothing.
    Returns the loaded row count; on any failure the previous rows stay published."""
    good, bad = drug_snapshot(raw, load_ts)
    PublishedTable(spark, quarantine).append(bad)
    return PublishedTable(spark, target).replace(good)


def load_landed_drug_file(spark: SparkSession, landed: str, target: str, quarantine: str, load_ts: str = LOAD_TS) -> int:
    """The load from header CSV files below ``landed``, whatever the order of their columns.  Returns the loaded row count."""
    raw = read_header_csv(spark, landed, ["year", "quarter", *TARGET_NAMES], null_tokens=())
    return load_latest_drug_snapshot(spark, raw, target, quarantine, load_ts)


def drug_file_changes(raw: DataFrame) -> DataFrame:
    """What changed from each quarter in the file to the next: products added and dropped, and old and new values of each column.

    The rows of a product and quarter become one set of values per column.  A product's quarters, in order, then tell
    what happened: two that follow each other in the file are compared, any gap is a drop and an addition.
    """
    others = [c for c in raw.columns if c not in ("year", "quarter", "ndc")]
    df = period_of(without_missing(raw)).filter("_year IS NOT NULL AND _quarter IS NOT NULL AND ndc IS NOT NULL")
    df = df.withColumn("ndc", F.when(F.length("ndc") < 11, F.lpad("ndc", 11, "0")).otherwise(F.col("ndc")))
    products = df.groupBy("_year", "_quarter", "ndc").agg(
        *[F.array_sort(F.collect_set(c)).alias(c) for c in others]).select("_year", "_quarter", "ndc", F.struct(*others).alias("now"))
    # One row per quarter in the file: few, whatever the number of products.
    quarters = df.select("_year", "_quarter").distinct()
    by_time = Window.orderBy("_year", "_quarter")
    quarters = quarters.select("_year", "_quarter", F.row_number().over(by_time).alias("_n"),
                               F.lead(F.struct("_year", "_quarter")).over(by_time).alias("_next"))
    history = Window.partitionBy("ndc").orderBy("_n")
    seen = (products.join(quarters, ["_year", "_quarter"]).withColumn("_before", F.lag("_n").over(history))
            .withColumn("_after", F.lead("_n").over(history)).withColumn("was", F.lag("now").over(history)))
    text, none = "array<string>", F.array().cast("array<string>")

    def change(name: str, old: Column, new: Column, when: Column) -> Column:
        return F.when(F.coalesce(when, F.lit(False)), F.struct(
            F.lit(name).alias("column_name"), old.cast(text).alias("old_values"), new.cast(text).alias("new_values")))

    follows = F.col("_before") == F.col("_n") - 1
    here = [change(c, F.col("was")[c], F.col("now")[c], follows & (F.col("was")[c] != F.col("now")[c])) for c in others]
    here.append(change("ndc", none, F.array("ndc"), (F.col("_n") > 1) & ~F.coalesce(follows, F.lit(False))))
    gone = change("ndc", F.array("ndc"), none, F.col("_next").isNotNull() & ~F.coalesce(F.col("_after") == F.col("_n") + 1, F.lit(False)))
    period = F.struct("_year", "_quarter")
    events = F.array(*[F.struct(period.alias("at"), c.alias("c")) for c in here], F.struct(F.col("_next").alias("at"), gone.alias("c")))
    return (seen.select("ndc", F.explode(F.filter(events, lambda e: e["c"].isNotNull())).alias("e"))
            .select(F.col("e.at._year").alias("year"), F.col("e.at._quarter").alias("quarter"), "ndc", "e.c.*"))


def parse_drug_dates(raw: DataFrame) -> DataFrame:
    """Each distinct non-missing text of the six date columns, parsed, with a bad flag."""
    df = without_missing(raw)
    texts = df.select(F.explode(F.array(*[F.col(c) for c in DATE_COLUMNS])).alias("text")).filter(
        F.col("text").isNotNull()).distinct()
    return texts.select("text", parse_us_date("text").alias("parsed"), bad_date("text").alias("bad"))


def implied_decimal_values(raw: DataFrame) -> DataFrame:
    """Each distinct package-size text as decimal(10,3) thousandths, with a bad flag."""
    texts = raw.select(F.col(UNITS).alias("units_text")).distinct()
    clean = missing_to_null("units_text")
    return texts.select("units_text", implied_decimal(clean).alias("value"), bad_decimal(clean).alias("bad"))


def first_download_url(docs: DataFrame, json_col: str = "json") -> Column:
    """The first distribution download address of a dataset metadata document; null if absent or invalid."""
    return F.get_json_object(F.col(json_col), "$.distribution[0].downloadURL")


# Jobs over a folder of tables.

def latest_period_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_period(read_table(spark, folder, "drug_file_rows")).select("year", "quarter", "ndc", "fda_product_name")


def conform_to_contract_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform_to_contract(read_table(spark, folder, "drug_file_rows"))


def parse_drug_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_drug_dates(read_table(spark, folder, "drug_file_rows"))


def implied_decimal_job(spark: SparkSession, folder: str) -> DataFrame:
    return implied_decimal_values(read_table(spark, folder, "drug_file_rows"))


def drug_file_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return drug_file_changes(read_table(spark, folder, "drug_file_rows"))
