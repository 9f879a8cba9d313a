"""Listings and requests with hand-built odd rows; the names, ids and dates are made up for the test."""

import datetime as dt

from pricelens.operators import dimensions as dims

PROV = "province_id string, province_name string, listed_order int"
REG = "regency_id string, province_id string, regency_name string, listed_order int"
REQ = ("request_id bigint, provinsi string, kabkota_target array<string>, tanggal_mulai string, "
       "tanggal_selesai string, tipe_laporan int, komoditas_filter array<string>")


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQ)


def test_resolve_province_first_listed_match(spark):
    provinces = spark.createDataFrame(
        [("91", "Papua Barat", 1), ("94", "Papua", 2), ("11", "Aceh", 3), ("12", None, 4)], PROV)
    req = _requests(spark, [
        (1, "papua", None, None, None, None, None),
        (2, "", None, None, None, None, None),
        (3, None, None, None, None, None, None),
        (4, "0011", None, None, None, None, None),
        (5, "ACEH", None, None, None, None, None),
        (6, "Mars", None, None, None, None, None),
        (7, " Aceh", None, None, None, None, None),
    ])
    got = {r["request_id"]: r["province_name"] for r in dims.resolve_province(req, provinces).collect()}
    assert got == {1: "Papua Barat", 2: None, 3: None, 4: "Aceh", 5: "Aceh", 6: None, 7: None}


def test_resolve_regencies_fallback(spark):
    provinces = spark.createDataFrame([("11", "Aceh", 1)], PROV)
    regencies = spark.createDataFrame([("1101", "11", " Kota Banda ", 1), ("1102", "11", "Kabupaten Gayo", 2),
                                       ("1103", "11", None, 3)], REG)
    req = _requests(spark, [(1, "Aceh", ["banda"], None, None, None, None),
                            (2, "Aceh", ["zzz"], None, None, None, None),
                            (3, "Aceh", None, None, None, None, None),
                            (4, "Aceh", ["1102"], None, None, None, None)])
    got = sorted((r["request_id"], r["regency_id"], r["regency_name"], r["filtered"])
                 for r in dims.resolve_regencies(req, provinces, regencies).collect())
    assert got == [(1, "1101", "Kota Banda", True),
                   (2, "1101", "Kota Banda", False), (2, "1102", "Kabupaten Gayo", False),
                   (3, "1101", "Kota Banda", False), (3, "1102", "Kabupaten Gayo", False),
                   (4, "1102", "Kabupaten Gayo", True)]


def test_recommend_falls_back_to_first_three(spark):
    provinces = spark.createDataFrame([("11", "Aceh", 1), ("12", "Bali", 2)], PROV)
    regencies = spark.createDataFrame([("1", "11", "D", 1), ("2", "11", "B", 2), ("3", "11", "A", 3),
                                       ("4", "11", "C", 4), ("5", "12", "Kota Denpasar", 1),
                                       ("6", "12", "Kabupaten Badung", 2)], REG)
    seeds = spark.createDataFrame([(1, "X", "Nowhere"), (2, "Y", "denpasar"), (3, "Z", "badung")],
                                  "seed_order int, seed_key string, city string")
    got = sorted((r["province_id"], r["regency_name"], r["from_seed"])
                 for r in dims.recommend_regencies(provinces, regencies, seeds).collect())
    assert got == [("11", "A", False), ("11", "B", False), ("11", "C", False), ("12", "Kota Denpasar", True)]


def test_validate_requests(spark):
    req = _requests(spark, [(1, None, None, "2024-1-5", "2024-02-30", None, None),
                            (2, None, None, "2024-01-05x", None, 3, None),
                            (3, None, None, "2024-03-01", "2024-01-01", 1, None),
                            (4, None, None, "2024-001-05", "", 7, None)])
    got = {r["request_id"]: r for r in dims.validate_requests(req).collect()}
    assert got[1]["start_date"] == dt.date(2024, 1, 5) and got[1]["end_valid"] is False
    assert got[1]["grain"] == 2 and got[1]["grain_label"] == "Mingguan"
    assert got[2]["start_valid"] is False and got[2]["grain_label"] == "Bulanan"
    assert got[3]["range_ok"] is False and got[3]["grain_label"] == "Harian"
    assert got[4]["start_valid"] is False and got[4]["grain_label"] is None


def test_name_datasets(spark):
    provinces = spark.createDataFrame([("33", "Jawa Tengah", 1), ("34", "A/B", 2)], PROV)
    req = _requests(spark, [(1, "jawa tengah", None, "2024-05-01", "2024-12-31", 2, None),
                            (2, "a/b", None, "2024-1-05", "bad", 2, None),
                            (3, "jawa", None, None, "2024-12-31", 2, None)])
    got = {r["request_id"]: r["file_name"] for r in dims.name_datasets(req, provinces).collect()}
    assert got == {1: "Jawa_Tengah_Mei-24_s.d_Des-24.xlsx", 2: "A_B_1-24_s.d_bad.xlsx"}


def test_select_commodities_and_plan(spark):
    commodities = spark.createDataFrame(
        [("cat_1", "Rice", 1), ("cat_2", "Sugar ", 2), ("grp_1", "Group", 3), ("cat_3", None, 4), ("31", "Rice", 5)],
        "comcat_id string, commodity_name string, listed_order int")
    cats = dims.commodity_categories(commodities)
    assert sorted(r["comcat_id"] for r in cats.collect()) == ["cat_1", "cat_2"]
    req = _requests(spark, [(1, "Aceh", [], "2024-01-01", "2024-02-01", None, []),
                            (2, "Aceh", ["banda"], "2024-01-01", "2024-02-01", 1, ["Rice", "Rice", "SUGAR"]),
                            (3, "Mars", None, "x", "y", 1, None)])
    sel = sorted((r["request_id"], r["comcat_id"]) for r in dims.select_commodities(req, cats).collect())
    assert sel == [(1, "cat_1"), (1, "cat_2"), (2, "cat_1"), (3, "cat_1"), (3, "cat_2")]
    provinces = spark.createDataFrame([("11", "Aceh", 1)], PROV)
    regencies = spark.createDataFrame([("1102", "11", "Kota Banda", 2), ("1101", "11", "Kota Bandar", 1)], REG)
    plan = {(r["request_id"], r["comcat_id"]): r for r in
            dims.plan_fetches(req, provinces, regencies, commodities).collect()}
    assert set(plan) == {(1, "cat_1"), (1, "cat_2"), (2, "cat_1")}
    assert plan[(1, "cat_1")]["regency_ids"] == "" and plan[(1, "cat_1")]["grain"] == 2
    assert plan[(2, "cat_1")]["regency_ids"] == "1101,1102" and plan[(2, "cat_1")]["price_type_id"] == 1


def test_provinces_match_either_way(spark):
    # Names made up for the test; the longer one is listed first.
    provinces = spark.createDataFrame([("11", "Take Utara", 1), ("12", "Take", 2), ("013", " Nari", 3), ("14", " ", 4),
                                       ("15", None, 5), ("16", "x" * 40, 6)],
                                      "province_id string, province_name string, listed_order int")
    terms = {" Take ": "12", "take": "11", "Province of TAKE UTARA": "11", "utara": "11", "nari": "013", "Nari": "013",
             "13": "013", "0012": "12", "12 ": None, "99": None, "": None, " ": "11", "zz": None, None: None,
             "a" * 3000 + "take": "12"}
    asked = spark.createDataFrame([(t,) for t in terms], "term string")
    found = {r.term: r.province_id for r in dims.provinces_either_way(asked, provinces).collect()}
    assert found == {t: p for t, p in terms.items() if p}


def test_suggestions_follow_the_typed_province(spark):
    provinces = spark.createDataFrame([("1", "Take", 1), ("2", "Nari", 2), ("3", "Gone", 3)],
                                      "province_id string, province_name string, listed_order int")
    regencies = spark.createDataFrame([("11", "1", " Kota Sujo", 1), ("12", "1", "Kabupaten Gama", 2), ("21", "2", "B", 1),
                                       ("22", "2", "A", 2), ("23", "2", "D", 3), ("24", "2", "C", 4)],
                                      "regency_id string, province_id string, regency_name string, listed_order int")
    seeds = spark.createDataFrame([(1, "Take", "Sujo")], "seed_order int, seed_key string, city string")
    requests = spark.createDataFrame([(1, " take "), (2, "2"), (3, "gone"), (4, None), (5, "?")],
                                     "request_id long, provinsi string")
    found = dims.suggest_regencies(requests, provinces, regencies, seeds).collect()
    assert {tuple(r) for r in found} == {(1, "1", "Kota Sujo", True), (2, "2", "A", False), (2, "2", "B", False),
                                         (2, "2", "C", False)}


def test_open_fetches_are_those_without_an_answer(spark):
    plan = spark.createDataFrame([(1, c, "Rice") for c in ("a", "b", "c", "d")],
                                 "request_id long, comcat_id string, commodity_name string")
    outcomes = spark.createDataFrame([(1, "a", "ok", 2), (1, "b", "empty", 1), (1, "c", "error", 1), (9, "d", "error", 3)],
                                     "request_id long, comcat_id string, outcome string, attempts int")
    found = {tuple(r) for r in dims.open_fetches(plan, outcomes).collect()}
    assert found == {(1, "c", "Rice", "failed", 1), (1, "d", "Rice", "not_fetched", 0)}
