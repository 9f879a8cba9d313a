"""Listings and ingest requests: cleaning the listings, resolving free-text
terms to provinces and regencies, recommending regencies, selecting
commodities, validating dates and planning one fetch task per commodity.

Substring matching ("a term contained in a name, ignoring case") is done as
an equi-join: every listed name is expanded once into its distinct lower-case
substrings, bounded by the name's length, and the terms are joined to them.
No step compares every request with every listed name. "An empty filter
selects everything" is likewise an equi-join on a null-safe selector key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import trim_ws
from pricelens.operators.joins import lookup_join

DEFAULT_GRAIN = 2
PRICE_TYPE_ID = 1
RECOMMEND_FALLBACK = 3

# Report grain labels: 1 daily, 2 weekly, 3 monthly.
GRAIN_LABELS = {1: "Harian", 2: "Mingguan", 3: "Bulanan"}

# Indonesian month abbreviations used in dataset file names, January to December.
FILE_MONTHS = ["Jan", "Feb", "Mar", "Apr", "Mei", "Jun", "Jul", "Agu", "Sep", "Okt", "Nov", "Des"]

DIGITS = r"\A[0-9]+\z"


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def normalize_provinces(provinces: DataFrame) -> DataFrame:
    """Province listing as (id, trimmed name) pairs, positioned by name then id."""
    from pricelens.operators.ranking import global_rank

    clean = (provinces.select("province_id", trim_ws("province_name").alias("province_name"))
             .where(_nonempty(F.col("province_id")) & _nonempty(F.col("province_name"))))
    return global_rank(clean, [F.col("province_name").asc(), F.col("province_id").asc()], "position")


def normalize_regencies(regencies: DataFrame) -> DataFrame:
    """Regency listing with trimmed names, positioned by name within each province."""
    clean = (regencies.select("regency_id", "province_id", trim_ws("regency_name").alias("regency_name"))
             .where(_nonempty(F.col("regency_id")) & _nonempty(F.col("regency_name"))))
    pos = F.row_number().over(Window.partitionBy("province_id").orderBy("regency_name", "regency_id"))
    return clean.withColumn("position", pos)


def commodity_categories(commodities: DataFrame) -> DataFrame:
    """Real commodities: ids starting with ``cat`` and a non-empty name, kept exactly."""
    return (commodities.where(F.col("comcat_id").startswith("cat") & _nonempty(F.col("commodity_name")))
            .select("comcat_id", "commodity_name"))


def select_commodities(requests: DataFrame, categories: DataFrame) -> DataFrame:
    """For each request, the categories its filter names exactly, or all when the filter is empty."""
    has_filter = F.coalesce(F.size("komoditas_filter") > 0, F.lit(False))
    wanted = requests.select(
        "request_id",
        F.explode(F.when(has_filter, F.transform("komoditas_filter", lambda x: F.struct(
            F.lit(False).alias("all"), x.alias("name"))))
            .otherwise(F.array(F.struct(F.lit(True).alias("all"), F.lit(None).cast("string").alias("name")))))
        .alias("w")).select("request_id", F.col("w.all").alias("all"), F.col("w.name").alias("name"))
    keys = (categories.select(F.lit(False).alias("all"), F.col("commodity_name").alias("name"),
                              "comcat_id", "commodity_name")
            .unionByName(categories.select(F.lit(True).alias("all"), F.lit(None).cast("string").alias("name"),
                                           "comcat_id", "commodity_name")))
    joined = wanted.join(keys, (wanted["all"] == keys["all"]) & wanted["name"].eqNullSafe(keys["name"]))
    return joined.select("request_id", "comcat_id", "commodity_name").distinct()


def _substrings(text: Column) -> Column:
    """All non-empty substrings of ``text`` (an array; may repeat)."""
    n = F.length(text)
    return F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.transform(F.sequence(F.lit(1), F.greatest(n - i + 1, F.lit(1))),
                              lambda k: F.substring(text, i, k))))


def name_substrings(df: DataFrame, name_col: str, keep: list[str]) -> DataFrame:
    """One row per (listed row, distinct lower-case substring of its name)."""
    lowered = F.lower(F.col(name_col))
    return (df.where(_nonempty(F.col(name_col)))
            .select(*keep, F.explode(F.array_distinct(_substrings(lowered))).alias("piece"))
            .where(F.col("piece") != ""))


def resolve_province(requests: DataFrame, provinces: DataFrame) -> DataFrame:
    """Each request's province term resolved to the first listed province it matches.

    All-digit terms match the id numerically; other terms match names that
    contain them, ignoring case. Output: request_id, province_id,
    province_name (nulls when nothing matches).
    """
    cands = provinces.where(F.col("province_id").isNotNull() & F.col("province_name").isNotNull()) \
        .select("province_id", "province_name", "listed_order")
    terms = requests.select("request_id", F.col("provinsi").alias("term"))
    is_digits = F.coalesce(F.col("term").rlike(DIGITS), F.lit(False))
    by_id = (terms.where(is_digits)
             .select("request_id", F.col("term").try_cast("decimal(38,0)").alias("num"))
             .join(cands.select(F.col("province_id").try_cast("decimal(38,0)").alias("num"),
                                "province_id", "province_name", "listed_order"), "num")
             .drop("num"))
    pieces = name_substrings(cands, "province_name", ["province_id", "province_name", "listed_order"])
    by_name = lookup_join(
        terms.where(~is_digits & _nonempty(F.col("term"))).select("request_id", F.lower("term").alias("piece")),
        pieces, "piece", "inner").drop("piece")
    matches = by_id.unionByName(by_name)
    first = (matches.groupBy("request_id")
             .agg(F.min_by(F.struct("province_id", "province_name"), "listed_order").alias("p")))
    return (requests.select("request_id").join(first, "request_id", "left")
            .select("request_id", F.col("p.province_id").alias("province_id"),
                    F.col("p.province_name").alias("province_name")))


def _regency_matches(requests: DataFrame, provinces: DataFrame, regencies: DataFrame) -> DataFrame:
    resolved = (resolve_province(requests, provinces).where(F.col("province_id").isNotNull())
                .join(requests.select("request_id", "kabkota_target"), "request_id"))
    regs = regencies.where(F.col("regency_name").isNotNull()) \
        .select("regency_id", "province_id", "regency_name", "listed_order")
    pairs = resolved.join(regs, "province_id")
    lname = F.lower(F.col("regency_name"))
    hit = F.coalesce(F.exists("kabkota_target", lambda t: F.coalesce(
        F.contains(lname, F.lower(t)) | (t == F.col("regency_id")), F.lit(False))), F.lit(False))
    any_hit = F.max(hit.cast("int")).over(Window.partitionBy("request_id")) == 1
    marked = pairs.withColumn("hit", hit).withColumn("filtered", any_hit)
    return marked.where(~F.col("filtered") | F.col("hit"))


def resolve_regencies(requests: DataFrame, provinces: DataFrame, regencies: DataFrame) -> DataFrame:
    """The regencies each request asks for; all of its province's when none match (filtered = false)."""
    m = _regency_matches(requests, provinces, regencies)
    return m.select("request_id", "regency_id", trim_ws("regency_name").alias("regency_name"), "filtered")


def recommend_regencies(provinces: DataFrame, regencies: DataFrame, seeds: DataFrame,
                        fallback: int = RECOMMEND_FALLBACK) -> DataFrame:
    """Suggested regencies per province from ordered seed city groups, else the first names."""
    names = (provinces.where(F.col("province_id").isNotNull()).select("province_id")
             .join(regencies.select("province_id", trim_ws("regency_name").alias("regency_name")), "province_id")
             .where(F.col("regency_name").isNotNull()).distinct())
    pieces = name_substrings(names, "regency_name", ["province_id", "regency_name"])
    cities = seeds.select("seed_order", F.lower("city").alias("piece")).where(_nonempty(F.col("piece"))).distinct()
    hits = lookup_join(pieces, cities, "piece", "inner").select("province_id", "regency_name", "seed_order")
    first_group = hits.groupBy("province_id").agg(F.min("seed_order").alias("seed_order"))
    seeded = (hits.join(first_group, ["province_id", "seed_order"], "left_semi")
              .select("province_id", "regency_name").distinct()
              .withColumn("from_seed", F.lit(True)))
    rest = names.join(first_group, "province_id", "left_anti")
    top = (rest.withColumn("rn", F.row_number().over(Window.partitionBy("province_id").orderBy("regency_name")))
           .where(F.col("rn") <= fallback)
           .select("province_id", "regency_name", F.lit(False).alias("from_seed")))
    return seeded.unionByName(top)


def provinces_either_way(terms: DataFrame, provinces: DataFrame) -> DataFrame:
    """``(term, province_id)`` of each distinct ``term`` that names a listed province or is part of its name.

    All-digit terms match the id as a number. Others match a name that contains the
    term or is contained in it, ignoring case; neither is trimmed, and blank names
    match nothing. The first match in listing order wins. Both directions are
    equi-joins: names are expanded into their substrings, and terms into their
    substrings that are as long as some name.
    """
    terms = terms.select("term").where(_nonempty(F.col("term"))).distinct()
    listed = provinces.where(F.col("province_id").isNotNull()).select("province_id", "province_name", "listed_order")
    named = listed.where(trim_ws("province_name") != "")
    number = F.when(F.col("term").rlike(DIGITS), F.ltrim(F.col("term"), F.lit("0")))
    by_id = terms.withColumn("number", number).where("number is not null").join(
        listed.where(F.col("province_id").rlike(DIGITS)).withColumn("number", F.ltrim("province_id", F.lit("0"))), "number")
    words = terms.where(number.isNull()).withColumn("lower", F.lower("term"))
    within_name = lookup_join(words.withColumn("piece", F.col("lower")),
                              name_substrings(named, "province_name", ["province_id", "listed_order"]), "piece", "inner")
    # The listing has a few dozen names, so there are at most as many lengths.
    lengths = [row[0] for row in named.select(F.length(F.lower("province_name"))).distinct().collect()]
    long_enough = F.filter(F.lit(lengths).cast("array<int>"), lambda n: n <= F.length("lower"))
    pieces = F.flatten(F.transform(long_enough, lambda n: F.transform(
        F.sequence(F.lit(1), F.length("lower") - n + 1), lambda start: F.substring("lower", start, n))))
    around_name = lookup_join(words.select("term", F.explode(F.array_distinct(pieces)).alias("piece")),
                              named.select(F.lower("province_name").alias("piece"), "province_id", "listed_order"),
                              "piece", "inner")
    found = [x.select("term", "province_id", "listed_order") for x in (by_id, within_name, around_name)]
    return found[0].union(found[1]).union(found[2]).groupBy("term").agg(
        F.min(F.struct("listed_order", "province_id")).alias("first")).select("term", "first.province_id")


def suggest_regencies(requests: DataFrame, provinces: DataFrame, regencies: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(request_id, province_id, regency_name, from_seed)``: regencies to offer for the province term of each request.

    Requests whose term matches no province, or one without suggestions, give no rows.
    """
    asked = requests.select("request_id", F.col("provinsi").alias("term"))
    found = lookup_join(asked, provinces_either_way(asked, provinces), "term", "inner")
    return lookup_join(found, recommend_regencies(provinces, regencies, seeds), "province_id", "inner").select(
        "request_id", "province_id", "regency_name", "from_seed")


def open_fetches(plan: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The planned fetches that are still to be made, with a ``reason`` and the ``attempts`` so far.

    ``plan`` is the result of :func:`plan_fetches`, ``outcomes`` that of
    :func:`pricelens.operators.fetches.replay_grid_fetches`. A fetch is open if it was
    never made (``not_fetched``) or all its attempts failed (``failed``). An empty
    reply is an answer, so it isn't asked for again.
    """
    done = outcomes.select("request_id", "comcat_id", "outcome", "attempts")
    reason = F.when(F.col("outcome").isNull(), "not_fetched").when(F.col("outcome") == "error", "failed")
    return (plan.join(done, ["request_id", "comcat_id"], "left").withColumn("reason", reason)
            .where("reason is not null")
            .select(*plan.columns, "reason", F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts")))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Date text checked as a real ``year-month-day``; grain defaulted to weekly and labelled."""
    def check(c: str) -> tuple[Column, Column]:
        shaped = F.coalesce(F.col(c).rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.lit(False))
        d = F.when(shaped, F.try_to_date(F.col(c), "yyyy-M-d"))
        return d, d.isNotNull()

    start, start_ok = check("tanggal_mulai")
    end, end_ok = check("tanggal_selesai")
    grain = F.coalesce(F.col("tipe_laporan"), F.lit(DEFAULT_GRAIN))
    labels = F.create_map(*[F.lit(v) for kv in GRAIN_LABELS.items() for v in kv])
    return requests.select(
        "request_id", start.alias("start_date"), end.alias("end_date"),
        start_ok.alias("start_valid"), end_ok.alias("end_valid"),
        (start_ok & end_ok & F.coalesce(start <= end, F.lit(False))).alias("range_ok"),
        grain.alias("grain"), F.try_element_at(labels, grain).alias("grain_label"),
    )


def _file_date(text: Column) -> Column:
    parts = F.split(text, "-")
    months = F.create_map(*[F.lit(v) for i, m in enumerate(FILE_MONTHS, 1) for v in (f"{i:02d}", m)])
    month = F.coalesce(F.try_element_at(months, parts[1]), parts[1])
    return F.when(F.size(parts) == 3,
                  F.concat(month, F.lit("-"), F.right(parts[0], F.lit(2)))).otherwise(text)


def name_datasets(requests: DataFrame, provinces: DataFrame) -> DataFrame:
    """Each request's workbook file name from its province and date range."""
    resolved = resolve_province(requests, provinces).where(F.col("province_id").isNotNull())
    r = resolved.join(requests.select("request_id", "tanggal_mulai", "tanggal_selesai"), "request_id") \
        .where(F.col("tanggal_mulai").isNotNull() & F.col("tanggal_selesai").isNotNull())
    name = F.concat(F.translate("province_name", " /", "__"), F.lit("_"), _file_date(F.col("tanggal_mulai")),
                    F.lit("_s.d_"), _file_date(F.col("tanggal_selesai")), F.lit(".xlsx"))
    return r.select("request_id", name.alias("file_name"))


def plan_fetches(requests: DataFrame, provinces: DataFrame, regencies: DataFrame,
                 commodities: DataFrame) -> DataFrame:
    """One fetch task per (request, selected commodity) for requests with a province."""
    resolved = resolve_province(requests, provinces).where(F.col("province_id").isNotNull())
    m = _regency_matches(requests, provinces, regencies)
    ids = (m.groupBy("request_id")
           .agg(F.max("filtered").alias("filtered"),
                F.sort_array(F.collect_list(F.struct("listed_order", "regency_id"))).alias("regs")))
    regency_ids = ids.select("request_id", F.when(
        F.col("filtered"), F.array_join(F.transform("regs", lambda s: s["regency_id"]), ","))
        .otherwise(F.lit("")).alias("regency_ids"))
    chosen = select_commodities(requests, commodity_categories(commodities))
    base = (resolved.select("request_id", "province_id")
            .join(requests.select("request_id", F.col("tanggal_mulai").alias("start_date"),
                                  F.col("tanggal_selesai").alias("end_date"),
                                  F.coalesce(F.col("tipe_laporan"), F.lit(DEFAULT_GRAIN)).alias("grain")),
                  "request_id")
            .join(regency_ids, "request_id", "left"))
    return (chosen.join(base, "request_id")
            .select("request_id", "comcat_id", "commodity_name", "province_id",
                    F.coalesce(F.col("regency_ids"), F.lit("")).alias("regency_ids"),
                    "start_date", "end_date", "grain", F.lit(PRICE_TYPE_ID).alias("price_type_id")))
