"""Profiling and validation of the inputs and results.

Each check is a DataFrame, not printed text, so it can be stored, compared and
scheduled. Checks by scheme or key aggregate with partial (map-side) combines, so
a hot scheme's rows collapse before any shuffle; whole rows are compared after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlens.functions.columns import PLAIN_DECIMAL, parse_nav, strip_ws


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, name, type as read, row count, missing values.

    A single aggregate pass counts every column's nulls.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f.name).isNull()).alias(f"_m{i}") for i, f in enumerate(fields)])
    entries = F.explode(F.array(*[
        F.struct(F.lit(i + 1).cast("bigint").alias("position"),
                 F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_m{i}").alias("missing"))
        for i, f in enumerate(fields)]))
    return (counts.select(F.col("_rows").alias("rows"), entries.alias("e"))
            .select(F.lit(table_name).alias("table_name"), "e.position", "e.column_name",
                    "e.data_type", "rows", "e.missing"))


def row_multiplicity(df: DataFrame) -> DataFrame:
    """Distinct rows with how often each occurs (nulls equal to nulls).

    Whole rows seldom repeat, so combining them before the shuffle would hold nearly
    all rows that a task reads in memory. They are shuffled first and counted after it.
    """
    return df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows and rows that repeat an earlier row exactly."""
    m = row_multiplicity(df)
    return m.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur more than once, with their number of rows."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def referential_match(prices: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Total, matched and unmatched price rows against the catalogue's scheme codes.

    Price rows are counted per scheme first (a partial aggregate), so the join
    sees one row per scheme code instead of every feed row.
    """
    per_code = prices.groupBy("scheme_code").agg(F.count(F.lit(1)).alias("_rows"))
    codes = catalogue.select("scheme_code").distinct().withColumn("_hit", F.lit(True))
    joined = per_code.join(codes, "scheme_code", "left")
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_rows"))), F.lit(0)).cast("bigint").alias("matched_rows"),
    ).withColumn("unmatched_rows", F.col("total_rows") - F.col("matched_rows"))


def model_summary(catalogue: DataFrame, prices: DataFrame) -> DataFrame:
    """Distinct schemes, distinct active schemes and price rows.

    Each side is aggregated on its own; the two one-row results are stacked and
    folded, so no feed row ever reaches a distinct count.
    """
    code = F.col("scheme_code")
    cat = catalogue.agg(F.count_distinct(code).alias("schemes"),
                        F.count_distinct(F.when(F.col("is_active"), code)).alias("active_schemes"),
                        F.lit(None).cast("bigint").alias("price_rows"))
    feed = prices.agg(F.lit(None).cast("bigint").alias("schemes"),
                      F.lit(None).cast("bigint").alias("active_schemes"),
                      F.count(F.lit(1)).alias("price_rows"))
    both = cat.unionByName(feed)
    return both.agg(F.max("schemes").alias("schemes"), F.max("active_schemes").alias("active_schemes"),
                    F.coalesce(F.max("price_rows"), F.lit(0)).alias("price_rows"))


PROFILE_DIMENSIONS = ("amc", "scheme_plan", "scheme_option", "category_group_clean", "is_active")


def value_profile(catalogue: DataFrame, dimensions=PROFILE_DIMENSIONS, top: dict | None = None) -> DataFrame:
    """Rows per stored value of each dimension (null is its own value).

    ``top`` maps a dimension to the number of most frequent values to keep (ties
    by value ascending); other dimensions keep every value.
    """
    top = {"amc": 20} if top is None else top
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in dimensions]))
    counts = (catalogue.select(pairs.alias("p")).groupBy("p.dimension", "p.value")
              .agg(F.count(F.lit(1)).alias("rows")))
    if not top:
        return counts
    from pyspark.sql import Window
    pos = F.row_number().over(Window.partitionBy("dimension")
                              .orderBy(F.col("rows").desc(), F.col("value").asc_nulls_first()))
    limit = None
    for d, k in top.items():
        cond = F.col("dimension") == F.lit(d)
        limit = F.when(cond, F.lit(k)) if limit is None else limit.when(cond, F.lit(k))
    return (counts.withColumn("_pos", pos)
            .where(limit.isNull() | (F.col("_pos") <= limit)).drop("_pos"))


def nav_coverage(universe: DataFrame, feed: DataFrame) -> DataFrame:
    """Per category group: universe schemes, their raw price rows and date span.

    Price rows are first reduced to one row per scheme, so the join and the
    group-level aggregate handle schemes, not rows.
    """
    per_scheme = (feed.join(universe.select("scheme_code"), "scheme_code", "left_semi")
                  .groupBy("scheme_code")
                  .agg(F.count(F.lit(1)).alias("_rows"), F.min("date").alias("_first"),
                       F.max("date").alias("_last")))
    joined = universe.select("scheme_code", "category_group_clean").join(per_scheme, "scheme_code", "left")
    return joined.groupBy("category_group_clean").agg(
        F.count_distinct("scheme_code").alias("scheme_count"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("nav_rows"),
        F.min("_first").alias("first_nav_date"),
        F.max("_last").alias("last_nav_date"))


NESTING_RULES = (
    ("5Y without 3Y or 1Y", lambda: F.col("cagr_5y").isNotNull()
     & (F.col("cagr_3y").isNull() | F.col("return_1y").isNull())),
    ("3Y without 1Y", lambda: F.col("cagr_3y").isNotNull() & F.col("return_1y").isNull()),
)


def nesting_violations(funds: DataFrame) -> DataFrame:
    """Schemes with a longer-horizon return but no shorter one; empty means passed."""
    label = None
    for name, rule in NESTING_RULES:
        label = F.when(rule(), F.lit(name)) if label is None else label.when(rule(), F.lit(name))
    return (funds.withColumn("violation", label).where(F.col("violation").isNotNull())
            .select("scheme_code", "scheme_name", "return_1y", "cagr_3y", "cagr_5y", "violation"))


NULL_RATE_METRICS = ("return_1y", "cagr_3y", "cagr_5y", "annualized_volatility",
                     "nav_1y_ago", "nav_3y_ago", "nav_5y_ago")


def null_rates(funds: DataFrame, metrics=NULL_RATE_METRICS) -> DataFrame:
    """Rows, null rows and null percent (1 place) per metric, in one pass."""
    counts = funds.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count_if(F.col(m).isNull()).alias(f"_n{i}") for i, m in enumerate(metrics)])
    entries = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"_n{i}").alias("null_rows"))
        for i, m in enumerate(metrics)]))
    out = counts.select(F.col("_rows").alias("total_rows"), entries.alias("e"))
    pct = F.try_divide(F.col("e.null_rows") * F.lit(100.0), F.col("total_rows").cast("double"))
    return out.select("e.metric", "total_rows", "e.null_rows",
                      F.round(pct, 1).alias("null_pct"))


def metric_coverage(funds: DataFrame) -> DataFrame:
    """Rows and non-null counts of the headline metrics."""
    return funds.agg(
        F.count(F.lit(1)).alias("schemes"),
        F.count("cagr_3y").alias("with_cagr_3y"),
        F.count("cagr_5y").alias("with_cagr_5y"),
        F.count("cagr_since_inception").alias("with_cagr_since_inception"),
        F.count("annualized_volatility").alias("with_volatility"),
        F.count("maximum_drawdown").alias("with_drawdown"))


def exclusion_leaks(analytics: DataFrame, excluded: DataFrame) -> DataFrame:
    """Distinct excluded schemes still present; the check passes at 0."""
    leaked = analytics.select("scheme_code").join(excluded.select("scheme_code"), "scheme_code", "left_semi")
    return (leaked.agg(F.count_distinct("scheme_code").alias("leaked_schemes"))
            .withColumn("passed", F.col("leaked_schemes") == 0))


def output_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def age_reconciliation(enriched: DataFrame) -> DataFrame:
    """Compare the youngest age tier with funds lacking a 1-year return."""
    young = F.col("fund_age_tier") == F.lit("<1Y")
    missing = F.col("return_1y").isNull()
    return enriched.agg(
        F.count_if(young).alias("under_1y"),
        F.count_if(missing).alias("missing_1y"),
        F.count_if(young & missing).alias("both"),
        F.count_if(young & ~missing).alias("under_1y_with_return"),
        F.count_if(~F.coalesce(young, F.lit(False)) & missing).alias("older_missing_return"))


def quarantine_reason(nav_text, known_scheme):
    """Why a raw price row cannot be used, or null when it can (first rule wins)."""
    text = strip_ws(nav_text)
    parsed = parse_nav(nav_text)
    return (F.when(~known_scheme, F.lit("unknown_scheme"))
            .when(nav_text.isNull() | (text == F.lit("")), F.lit("missing"))
            .when(~text.rlike(PLAIN_DECIMAL) | parsed.isNull(), F.lit("unparseable"))
            .when(parsed <= 0, F.lit("not_positive")))


def nav_quarantine(feed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Raw feed rows that cannot be used, unchanged, with the first failing reason."""
    codes = catalogue.select("scheme_code").distinct().withColumn("_known", F.lit(True))
    joined = feed.join(codes, "scheme_code", "left")
    reason = quarantine_reason(F.col("nav"), F.coalesce(F.col("_known"), F.lit(False)))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*feed.columns, "reason"))


def _check(name: str, frame: DataFrame, checked: str, failing: str) -> DataFrame:
    return frame.select(F.lit(name).alias("check"),
                        F.coalesce(F.col(checked), F.lit(0)).cast("bigint").alias("checked"),
                        F.coalesce(F.col(failing), F.lit(0)).cast("bigint").alias("failing"))


def input_validation_report(feed: DataFrame, catalogue_raw: DataFrame) -> DataFrame:
    """One row per data-quality check with rows examined and rows failing.

    Every feed check is an aggregate over the feed's distinct rows with their
    multiplicities, and Spark reuses the exchange below them across the checks.
    """
    m = row_multiplicity(feed)
    invalid = ~F.coalesce(parse_nav(F.col("nav")) > 0, F.lit(False))
    prices = m.agg(F.sum("_n").alias("rows"),
                   (F.sum("_n") - F.count(F.lit(1))).alias("repeated"),
                   F.sum(F.when(invalid, F.col("_n"))).alias("invalid"))
    keys = (m.groupBy("scheme_code", "date").agg(F.sum("_n").alias("_k"))
            .agg(F.count(F.lit(1)).alias("keys"), F.count_if(F.col("_k") > 1).alias("repeated_keys")))
    per_code = m.groupBy("scheme_code").agg(F.sum("_n").alias("_rows"))
    cat_codes = catalogue_raw.groupBy("scheme_code").agg(F.count(F.lit(1)).alias("_c"))
    refs = per_code.join(cat_codes, "scheme_code", "full").agg(
        F.sum("_rows").alias("rows"),
        F.sum(F.when(F.col("_c").isNull(), F.col("_rows"))).alias("unmatched"),
        F.count_if(F.col("_c").isNotNull()).alias("codes"),
        F.count_if(F.col("_c").isNotNull() & F.col("_rows").isNull()).alias("without_prices"))
    cat_keys = cat_codes.agg(F.count(F.lit(1)).alias("codes"), F.count_if(F.col("_c") > 1).alias("repeated_codes"))
    cat_rows = row_multiplicity(catalogue_raw).agg(
        F.sum("_n").alias("rows"), (F.sum("_n") - F.count(F.lit(1))).alias("repeated"))
    parts = [
        _check("repeated_catalogue_keys", cat_keys, "codes", "repeated_codes"),
        _check("repeated_catalogue_rows", cat_rows, "rows", "repeated"),
        _check("repeated_price_rows", prices, "rows", "repeated"),
        _check("repeated_price_keys", keys, "keys", "repeated_keys"),
        _check("unmatched_price_rows", refs, "rows", "unmatched"),
        _check("invalid_nav_rows", prices, "rows", "invalid"),
        _check("schemes_without_prices", refs, "codes", "without_prices"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
