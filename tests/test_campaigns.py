"""Upgrade offers, phase-outs, next purchases and late revenue by hand, and shoppers as repaired and as published."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from golden import golden_star
from shoplens.operators import campaigns, prepare, publish, trends
from shoplens.sources.schemas import SHOPPERS
from shoplens.sources.star import load_star

D = dt.date
AS_OF = D(2023, 1, 1)
LINE = "customer_key bigint, product_key bigint, order_date date, order_number string, sales_amount decimal(19,4), loaded_at timestamp"


def order_lines(spark, rows):
    return spark.createDataFrame([(*row[:4], None if row[4] is None else Decimal(row[4]), *(row[5:] or [None])) for row in rows], LINE)


def test_phase_out_counts_loyal_customers_and_their_other_spend(spark):
    catalog = spark.createDataFrame([
        (1, "A", "Old", "Outdated"), (2, "A", "New", "Current"), (3, "A", "Newer", "Current"), (4, "B", "Alone", "Outdated"), (5, "a", "Other", "Current")],
        "product_key bigint, item_code string, product_name string, status string")
    day = D(2022, 1, 1)
    lines = order_lines(spark, [
        (7, 1, day, "x", "10"), (7, 1, day, "x", "10"), (7, 3, day, "y", "5"), (7, None, day, "y", "1"),  # loyal, has the successor
        (8, 1, day, "z", "100"), (8, 3, day, "z", "100"),                                                # one order: not loyal
        (9, 1, day, "v", None), (9, 99, day, "w", "3"), (None, 1, day, "u", "50")])
    found = {r.product_key: tuple(r)[1:] for r in campaigns.phase_out_impact(lines, catalog).collect()}
    assert found == {1: ("Old", 3, 3, 2, 1, Decimal(20), Decimal(29)), 4: ("Alone", None, 0, 0, 0, None, None)}


def test_next_purchase_is_the_next_day_with_lines(spark):
    star = golden_star(spark)
    lines = order_lines(spark, [
        (1, 10, D(2022, 1, 1), "a", "1"), (1, 20, D(2022, 1, 1), "b", "1"), (1, 20, D(2022, 1, 1), "b", "1"),  # Mountain and Helmets
        (1, 20, D(2022, 1, 4), "c", "1"),
        (1, 99, D(2022, 1, 9), "d", "1"),       # unknown product: a purchase without a sub-category
        (1, 30, D(2022, 1, 10), "e", "1"),      # missing sub-category
        (2, 20, D(2022, 1, 1), "f", "1"), (2, 11, D(2022, 1, 3), "g", "1"), (2, 20, D(2022, 1, 13), "h", "1"), (None, 10, D(2022, 1, 2), "i", "1")])
    found = {(r[0], r[1]): tuple(r)[2:] for r in campaigns.next_purchase_paths(lines, star.catalog).collect()}
    assert found == {("Mountain", "Helmets"): (2, 2, 1.0, 6.5), ("Helmets", "Helmets"): (1, 1, pytest.approx(1 / 3), 3.0),
                     ("Helmets", "Mountain"): (1, 1, pytest.approx(1 / 3), 2.0)}


def test_revenue_grows_as_lines_arrive(spark):
    at = lambda *day: dt.datetime(*day, tzinfo=dt.timezone.utc)
    lines = order_lines(spark, [
        (1, 1, D(2022, 11, 5), "a", "10", at(2022, 11, 30, 23, 59)), (1, 1, D(2022, 11, 5), "a", "30", at(2023, 1, 1)),
        (1, 1, D(2022, 12, 5), "b", "-5", at(2022, 11, 1)), (1, 1, D(2022, 12, 5), "b", "5", at(2023, 1, 31)),  # early, then cancelled out
        (1, 1, D(2023, 3, 1), "c", None, at(2023, 1, 1))])
    found = {tuple(r)[:3]: (int(r.revenue), r.completeness) for r in trends.revenue_as_reported(lines).collect()}
    assert found == {(2022, 11, 0): (10, 0.25), (2022, 11, 1): (10, 0.25), (2022, 11, 2): (40, 1.0), (2022, 12, 0): (-5, None),
                     (2022, 12, 1): (0, None), (2023, 3, 0): (0, None)}


def test_one_spelling_per_city_and_repair_twice(spark):
    cities = ["Oslo", "oslo", "oslo  ", "OSLO", "Lima", "LIMA", "Limá", None, "null "]
    genders = ["F", "female ", "m", "MALE", "x ", None, "Null", "Male", "Female"]
    rows = [(n, "A", "B", "A  B ", gender, D(2022, 5, 1) if n else None, city) for n, (city, gender) in enumerate(zip(cities, genders))]
    shoppers = spark.createDataFrame(rows + rows[:3], SHOPPERS)
    lines = order_lines(spark, [(1, 1, D(2022, 4, 1), "a", "1"), (2, 1, D(2022, 6, 1), "b", "1"), (None, 1, D(2020, 1, 1), "c", "1")])
    repaired = prepare.repair_shoppers(shoppers, lines)
    found = sorted(repaired.collect())
    assert [r.city for r in found] == ["oslo"] * 4 + ["LIMA"] * 2 + ["Limá", "Others", "Others"]
    assert [r.gender for r in found] == ["Female", "Female", "Male", "Male", "x", "Others", "Others", "Male", "Female"]
    assert [r.first_purchase_date for r in found[:3]] == [None, D(2022, 4, 1), D(2022, 5, 1)]
    assert sorted(prepare.repair_shoppers(repaired, lines).collect()) == found


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
def test_published_rows_are_the_sales_rows_without_rare_attributes(spark, data_root, sample):
    base = os.path.join(data_root, sample)
    star = load_star(spark, base)
    published = publish.published_sales(star.order_lines, star.shoppers, star.catalog, "made-up secret")
    assert published.columns == publish.PUBLISHED_COLUMNS
    assert_same(published.drop("customer_code", "order_code"), base, publish.UNCODED_SALES_SQL)
    counts = [F.count_distinct(column) for column in ("customer_code", "order_code")]
    assert tuple(published.agg(*counts).first()) == tuple(star.order_lines.agg(F.count_distinct("customer_key"), F.count_distinct("order_number")).first())


def test_codes_depend_on_the_secret_alone(spark, capsys):
    star = golden_star(spark)

    def coded(secret):
        return publish.published_sales(star.order_lines, star.shoppers, star.catalog, secret, min_customers=1)

    secret = "made-up secret é"
    key = hashlib.sha256(secret.encode()).digest()
    expected = {hmac.new(key, f"order:SO{n}".encode(), "sha256").hexdigest() for n in range(1, 11)}
    assert {r.order_code for r in coded(secret).collect()} == expected
    assert expected.isdisjoint(r.order_code for r in coded("").collect())
    # Neither the secret nor the key made from it shows in the plan.
    coded(secret).explain("extended")
    plan = capsys.readouterr().out.lower()
    pad = bytes(b ^ 0x36 for b in key)
    assert "sha2" in plan and secret not in plan and pad.hex()[:16] not in plan and pad.hex(" ")[:20] not in plan
