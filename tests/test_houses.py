import pytest

from oracle import assert_same, duck
from tessera.plans import houses

CASES = [
    (houses.house_lines_parse, houses.HOUSE_LINES_PARSE_SQL),
    (houses.average_price_by_bedrooms, houses.AVERAGE_PRICE_BY_BEDROOMS_SQL),
    (houses.count_sum_price_by_bedrooms, houses.COUNT_SUM_PRICE_BY_BEDROOMS_SQL),
    (houses.house_listing_quarantine_summary, houses.HOUSE_LISTING_QUARANTINE_SUMMARY_SQL),
    (houses.house_bedrooms_formats, houses.HOUSE_BEDROOMS_FORMATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_house_jobs_match_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), duck(medium, sql))


def test_quantiles_are_group_values_within_rank_error(spark, medium):
    got = houses.house_price_quantiles_by_bedrooms(spark, medium).collect()
    prices = duck(medium, "WITH " + houses.HOUSE_OUTCOMES_SQL + "SELECT bedrooms, price FROM parsed")
    groups = {}
    for b, p in zip(prices["bedrooms"], prices["price"]):
        groups.setdefault(b, []).append(p)
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[r["bedrooms"]])
        m = len(values)
        assert r["n"] == m and r["p50"] <= r["p90"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "quantile must be a listed price"
            assert min(abs(k - q * m) for k in ranks) <= max(0.01 * m, 1)


def test_header_blank_short_and_bad_price(spark):
    # Made-up listing lines: header, data line naming Bedrooms, blank, short,
    # non-numeric price, padded bedrooms and a trailing CR.
    lines = spark.createDataFrame(
        list(
            enumerate(
                [
                    "MLS,Location,Price,Bedrooms,Bathrooms,Size,Price SQ Ft,Status",
                    "1,Bedrooms Hill,100.00,3,1,1,1,R",
                    " ",
                    "2,Short,5",
                    "3,Town,call,3,1,1,1,R",
                    "4,Town, 200.50 , 3,1,1,1,R",
                    "5,Town,300,3\r",
                ]
            )
        ),
        "line_id long, line string",
    )
    rows = {r["line_id"]: r["outcome"] for r in houses.classify_house_lines(lines).collect()}
    assert rows == {0: "header", 1: "header", 2: "blank", 3: "short", 4: "bad_price", 5: "parsed", 6: "parsed"}
    parsed = {r["line_id"]: (r["price"], r["bedrooms"]) for r in houses.parsed_listings(lines).collect()}
    assert parsed == {5: (200.5, " 3"), 6: (300.0, "3")}
