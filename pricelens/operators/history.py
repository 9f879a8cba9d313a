"""Price history across all saved datasets: the merged history, inflation, seasons and commodity groups.

Saved datasets overlap, since the same grid is often requested again for a
longer range. Everything here reads their cleaned cells together
(:func:`pricelens.operators.cleaning.clean_cells`) and aggregates before it
compares, so a commodity or province that most datasets hold is combined on
the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import trim_ws
from pricelens.operators.joins import lookup_join
from pricelens.session import checkpoint_root

HISTORY_KEY = ["komoditas", "province", "region", "grain", "period"]
#: Commodity groups of the dashboard, with the words that put a commodity into them.
PRESET_GROUPS = {"beras": ("beras", "rice"), "daging_telur": ("daging", "telur", "meat", "beef", "egg")}


def dataset_provinces(clean: DataFrame) -> DataFrame:
    """``(dataset_id, province)``: the smallest region name among each dataset's province rows."""
    return clean.where(F.col("row_level") == 1).groupBy("dataset_id").agg(F.min("region").alias("province"))


def in_provinces(clean: DataFrame) -> DataFrame:
    """``clean`` with the ``province`` of each dataset, null if it has none.

    :func:`pricelens.operators.cleaning.placed_cells` has it already, so those cells aren't read again.
    """
    return clean if "province" in clean.columns else clean.join(dataset_provinces(clean), "dataset_id", "left")


def dataset_prices(clean: DataFrame, grains: DataFrame) -> DataFrame:
    """What each dataset has to say about each commodity, province, region, grain and period.

    ``grains`` has each ``period_label``'s ``grain``. Where a dataset repeats a
    region, ``first`` is the price of its first row; ``lowest`` and ``highest`` are over all.
    """
    placed = lookup_join(in_provinces(clean).where("price is not null and period is not null"), grains, "period_label", "inner")
    regional = ~F.col("is_national")
    return (placed.select("dataset_id", "komoditas", F.when(regional, F.col("province")).alias("province"),
                          F.when(regional, F.col("region")).alias("region"), "grain", "period", "price",
                          "row_order", "period_label")
            .groupBy("dataset_id", *HISTORY_KEY)
            .agg(F.min(F.struct("row_order", "period_label", "price")).alias("first"),
                 F.min("price").alias("lowest"), F.max("price").alias("highest")))


def merge_price_history(prices: DataFrame, saved: DataFrame) -> DataFrame:
    """One price per commodity, province, region, grain and period over all datasets: the most recently saved.

    ``prices`` is the result of :func:`dataset_prices`, ``saved`` has each dataset's
    ``id`` and ``created_at``. Undated and unlisted datasets count as the oldest,
    ties go to the largest dataset id. A gap in a newer dataset never hides an older
    price. ``n_datasets``, ``min_price`` and ``max_price`` tell how many datasets
    have a price there and how far they disagree. National prices have neither
    province nor region.
    """
    dated = lookup_join(prices, saved.select(F.col("id").alias("dataset_id"), "created_at"), "dataset_id", "left")
    newest = F.struct("created_at", "dataset_id", F.col("first.price").alias("price"))
    return dated.groupBy(*HISTORY_KEY).agg(
        F.max(newest).alias("newest"), F.count("*").alias("n_datasets"), F.min("lowest").alias("min_price"),
        F.max("highest").alias("max_price")).select(
        *HISTORY_KEY, "newest.price", "newest.dataset_id", "n_datasets", "min_price", "max_price")


def superseded_datasets(ids: DataFrame, prices: DataFrame, merged: DataFrame) -> DataFrame:
    """How much of the merged history rests on each dataset of ``ids(dataset_id)``.

    ``n_prices`` counts the merged prices for which the dataset has one of its own,
    ``n_current`` those taken from it, and ``n_only`` those that no other dataset has.
    A dataset is superseded if nothing is taken from it: deleting it changes no price.
    """
    own = prices.groupBy("dataset_id").agg(F.count("*").alias("n_prices"))
    taken = merged.groupBy("dataset_id").agg(F.count("*").alias("n_current"),
                                             F.count_if(F.col("n_datasets") == 1).alias("n_only"))
    counts = ids.select("dataset_id").distinct().join(own, "dataset_id", "left").join(taken, "dataset_id", "left")
    return counts.na.fill(0).withColumn("superseded", F.col("n_current") == 0)


def _month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def _first_day(month_number: Column) -> Column:
    return F.make_date(F.floor((month_number - 1) / 12), (month_number - 1) % 12 + 1, F.lit(1))


def plan_backfill(clean: DataFrame, provinces: DataFrame, categories: DataFrame) -> DataFrame:
    """Ranges of months in which a listed province has no price of a listed commodity.

    ``provinces`` is the result of :func:`pricelens.operators.dimensions.normalize_provinces`,
    ``categories`` that of :func:`pricelens.operators.dimensions.commodity_categories`. The
    months asked for run from the first to the last with any price. A month is covered by
    any regional price in a dataset of the province; names are compared exactly.
    """
    checkpoint_root(clean.sparkSession)
    month = _month_number("period")
    # One row per province and commodity, kept, as both the span and the gaps are read from it.
    priced = (in_provinces(clean).where("price is not null and period is not null")
              .groupBy(F.col("province").alias("province_name"), F.col("komoditas").alias("commodity_name"))
              .agg(F.min(month).alias("first"), F.max(month).alias("last"),
                   F.array_sort(F.collect_set(F.when(~F.col("is_national"), month))).alias("months")).checkpoint())
    span = priced.agg(F.min("first").alias("first"), F.max("last").alias("last"))
    covered = priced.select("province_name", "commodity_name", "months")
    # Every province is asked for every commodity; both listings are short and don't grow with the prices.
    pairs = (provinces.select("province_id", "province_name")
             .crossJoin(F.broadcast(categories.select("comcat_id", "commodity_name"))).crossJoin(F.broadcast(span)))
    none = F.array().cast("array<int>")
    edges = F.concat(F.array(F.col("first") - 1), F.coalesce("months", none), F.array(F.col("last") + 1))
    # A gap lies between two covered months, or the ends of the span, that don't follow each other.
    gaps = F.filter(F.transform(edges, lambda month, i: F.struct(month.alias("after"), F.get(edges, i + 1).alias("before"))),
                    lambda gap: gap["before"] - gap["after"] > 1)
    found = (pairs.where("first is not null").join(covered, ["province_name", "commodity_name"], "left")
             .select("province_id", "province_name", "comcat_id", "commodity_name", F.explode(gaps).alias("gap")))
    return found.select("province_id", "province_name", "comcat_id", "commodity_name",
                        _first_day(F.col("gap.after") + 1).alias("start_date"),
                        F.last_day(_first_day(F.col("gap.before") - 1)).alias("end_date"),
                        (F.col("gap.before") - F.col("gap.after") - 1).cast("int").alias("n_months"))


def name_key(name: Column | str) -> Column:
    """What equal region names share: case, white space and a leading ``Kab.`` for ``Kabupaten`` make no difference."""
    spaced = F.regexp_replace(F.lower(trim_ws(name)), r"[ \t\n\x0B\f\r]+", " ")
    return F.regexp_replace(spaced, r"\Akab\.?(?= |\z)", "kabupaten")


def link_regions(clean: DataFrame, provinces: DataFrame, regencies: DataFrame) -> DataFrame:
    """The listed province and regency of each region name in the regency rows of saved datasets.

    Names match as :func:`name_key` says, never in part; of several listed ones the
    first counts. Without a match an id is null, and a regency needs its province.
    """
    named = (clean.where((F.col("row_level") == 2) & (F.col("region") != "")).select("dataset_id", "region").distinct()
             .join(dataset_provinces(clean), "dataset_id", "left")
             .groupBy("province", "region").agg(F.count("*").alias("n_datasets")))
    by_name = (provinces.groupBy(name_key("province_name").alias("province_key"))
               .agg(F.min_by("province_id", "listed_order").alias("province_id")))
    within = (regencies.groupBy("province_id", name_key("regency_name").alias("region_key"))
              .agg(F.min_by("regency_id", "listed_order").alias("regency_id")))
    keyed = named.withColumns({"province_key": name_key("province"), "region_key": name_key("region")})
    found = lookup_join(lookup_join(keyed, by_name, "province_key", "left"), within, ["province_id", "region_key"], "left")
    return found.select("province", "region", "province_id", "regency_id", "n_datasets")


def inflation_report(monthly: DataFrame) -> DataFrame:
    """Change of each monthly mean from the month before and from the same month a year before, in percent.

    ``monthly`` is the result of :func:`pricelens.operators.analytics.rollup_regions`.
    A month without a mean gives null for the months compared with it; no other
    month stands in. Each mean is sent to the months that need it, so a single
    grouping brings the three together.
    """
    uses = F.explode(F.array(*(F.struct(F.add_months("month", ahead).alias("to"), F.lit(ahead).alias("ahead"))
                               for ahead in (0, 1, 12)))).alias("use")
    sent = monthly.select("komoditas", "level", "province", "regency", "mean_price", uses)

    def mean_from(ahead: int) -> Column:
        return F.max(F.when(F.col("use.ahead") == ahead, F.col("mean_price")))

    met = sent.groupBy("komoditas", F.col("use.to").alias("month"), "level", "province", "regency").agg(
        mean_from(0).alias("mean_price"), mean_from(1).alias("previous"), mean_from(12).alias("year_ago"))

    def change(before: str) -> Column:
        return (F.col("mean_price") - F.col(before)) / F.col(before) * 100.0

    return met.where("mean_price is not null").select(
        "komoditas", "month", "level", "province", "regency", "mean_price", change("previous").alias("mom_pct"),
        change("year_ago").alias("yoy_pct"))


def national_monthly_means(clean: DataFrame) -> DataFrame:
    """``(komoditas, month, mean_price)`` over the national prices of all datasets."""
    return (clean.where(F.col("is_national") & F.col("price").isNotNull() & F.col("period").isNotNull())
            .groupBy("komoditas", F.trunc("period", "month").alias("month")).agg(F.avg("price").alias("mean_price")))


def seasonal_profile(monthly: DataFrame) -> DataFrame:
    """Each commodity's price by calendar month relative to its yearly mean, averaged over its complete years.

    ``monthly`` is the result of :func:`national_monthly_means`. Years without all
    twelve months would shift the mean towards the months they have, so they don't count.
    """
    years = (monthly.groupBy("komoditas", F.year("month").alias("year"))
             .agg(F.avg("mean_price").alias("yearly"), F.collect_list(F.struct("month", "mean_price")).alias("months"))
             .where(F.size("months") == 12))
    ratios = years.select("komoditas", "yearly", F.explode("months").alias("m"))
    return ratios.groupBy("komoditas", F.month("m.month").alias("month_of_year")).agg(
        F.avg(F.col("m.mean_price") / F.col("yearly")).alias("seasonal_index"), F.count("*").cast("int").alias("n_years"))


def in_groups(name: Column, groups: dict[str, tuple[str, ...]]) -> Column:
    """The groups, as an array, of which ``name`` contains a keyword, ignoring case."""
    lower = F.lower(name)
    found = []
    for group, keywords in groups.items():
        contains = F.lit(False)
        for keyword in keywords:
            contains = contains | F.contains(lower, F.lower(F.lit(keyword)))
        found.append(F.when(contains, F.lit(group)))
    return F.array_compact(F.array(*found))


def commodity_group_trend(monthly: DataFrame, groups: dict[str, tuple[str, ...]] = PRESET_GROUPS) -> DataFrame:
    """``(group_name, month, mean_price, n_commodities)``: the mean over each group's commodities, each counting once.

    ``monthly`` is the result of :func:`national_monthly_means`. A commodity can
    belong to several groups.
    """
    member = monthly.select(F.explode(in_groups(F.col("komoditas"), groups)).alias("group_name"), "month", "mean_price")
    return member.groupBy("group_name", "month").agg(
        F.avg("mean_price").alias("mean_price"), F.count("*").cast("int").alias("n_commodities"))


def _months_with_index(monthly: DataFrame, start: Column) -> DataFrame:
    """The rows of ``monthly`` in months that the ``start`` month reaches through shared commodities.

    A month is reached by an earlier reached month with one of its commodities. Every
    pass carries each commodity's first reached month on; few passes are needed, as
    most commodities are there from the start.
    """
    since = monthly.where(F.col("month") == start).select("komoditas", F.col("month").alias("since"))
    n_before = None
    while True:
        months = monthly.join(since, "komoditas").where("month >= since").select("month").distinct().checkpoint()
        reached = monthly.join(F.broadcast(months), "month", "left_semi")  # One row per calendar month.
        n_months = months.count()
        if n_months == n_before:
            return reached
        n_before = n_months
        since = reached.groupBy("komoditas").agg(F.min("month").alias("since"))


def food_price_index(monthly: DataFrame) -> DataFrame:
    """One price index over all commodities, chained from month to month; the first month is 100.

    ``monthly`` is the result of :func:`national_monthly_means`, best read from a stored
    table, as it is read repeatedly. A month is compared with its base, the latest
    earlier month that has an index and shares a commodity with it: the index changes by
    the geometric mean of the shared commodities' price ratios. So commodities that
    appear or vanish don't move it. Months without a base have no index.
    """
    checkpoint_root(monthly.sparkSession)
    first_month = monthly.agg(F.min("month").cast("string")).first()[0]
    start = F.lit(first_month or "0001-01-01").cast("date")
    reached = _months_with_index(monthly, start)
    before = F.lag("month").over(Window.partitionBy("komoditas").orderBy("month"))
    bases = reached.withColumn("before", before).groupBy("month").agg(F.max("before").alias("base_month"))
    then = reached.select("komoditas", F.col("month").alias("base_month"), F.col("mean_price").alias("base_price"))
    steps = (reached.join(bases, "month").join(then, ["komoditas", "base_month"]).groupBy("month", "base_month")
             .agg(F.avg(F.ln(F.col("mean_price") / F.col("base_price"))).alias("step"),
                  F.count("*").cast("int").alias("n_commodities")))
    # One entry per calendar month, so the chain is short. Bases come before the months that rest on them.
    chain = F.array_sort(F.collect_list(F.struct("month", "base_month", "step")))
    levels = steps.agg(chain.alias("chain")).select(F.explode(F.aggregate(
        "chain", F.create_map(start, F.lit(0.0)),
        lambda known, to: F.map_concat(known, F.create_map(to["month"], known[to["base_month"]] + to["step"])))
    ).alias("month", "level"))
    return (monthly.select("month").distinct().join(levels, "month", "left").join(steps, "month", "left")
            .select("month", (F.exp("level") * 100.0).alias("index_value"), "base_month",
                    F.coalesce("n_commodities", F.lit(0)).alias("n_commodities")))
