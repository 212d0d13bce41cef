import datetime as dt

from papyra.functions.dates import localize_dates


def test_local_dates_cross_midnight(spark):
    rows = [(1, dt.datetime(2026, 1, 1, 23, 30), "2026-01-01 16:59:59", dt.datetime(2026, 3, 1, 0, 15)),
            (2, None, "not a time", None)]
    df = spark.createDataFrame(rows, "id int, updated_at timestamp_ntz, create_date string, created_at timestamp_ntz")
    got = {r.id: r for r in localize_dates(df, ["updated_at", "create_date"], "Asia/Ho_Chi_Minh").collect()}
    assert (got[1].updated_at, got[1].create_date) == ("2026-01-02", "2026-01-01")
    assert got[1].created_at == dt.datetime(2026, 3, 1, 0, 15)
    assert (got[2].updated_at, got[2].create_date) == (None, None)


def test_instants_use_their_own_zone(spark):
    df = spark.sql("select timestamp'2026-06-30 20:00:00' as updated_at")
    assert localize_dates(df, ["updated_at"], "Asia/Tokyo").first().updated_at == "2026-07-01"
    assert localize_dates(df, ["updated_at"], "America/New_York").first().updated_at == "2026-06-30"


def test_company_filter_without_parameters_keeps_all(spark, sf0001):
    from papyra.operators import companies
    from papyra.sources.tables import Tables
    table = Tables(spark, sf0001).companies
    assert companies.filter_company_hits_job(spark, sf0001).count() == table.count()
    kept = {r.company_id for r in companies.filter_hits(table, year_from=1995, capital_to=50_000_000).collect()}
    assert kept == {r.company_id for r in table.collect()
                    if r.founded and r.founded.year >= 1995 and r.capital is not None and r.capital <= 50_000_000}
