"""Persons, erased customers, and the reports that name people. All people here are made up."""

import datetime as dt
import glob
import os
import uuid
from marginwatch.operators.overstatement import leakage_overstatement
from marginwatch.operators.persons import person_360
from marginwatch.plans.core_jobs import Inputs
from tests.support import data_dir

ITEMS = "customer_id long, order_id long, order_date date, status string, sale_price double"


def test_a_person_who_buys_under_another_id_has_not_churned(spark):
    users = [(1, "Ann@x.org"), (2, " ann@X.org "), (2, "ann2@x.org"), (3, "ANN2@x.org"), (4, None), (5, ""), (6, " "), (None, "ann@x.org"), (1, "Ann@x.org")]
    old, new = dt.date(2024, 1, 1), dt.date(2024, 12, 1)
    items = [(1, 10, old, "Complete", 600.0), (3, 11, new, "Returned", 20.0), (3, 10, new, None, None), (4, 12, old, "Complete", 501.0), (None, 13, new, "Complete", 9.0)]
    got = person_360(spark.createDataFrame(users, "id long, email string"), spark.createDataFrame(items, ITEMS), dt.date(2025, 1, 1))
    assert sorted(map(tuple, got.collect())) == [
        (1, 3, 2, 620.0, 1, new, False, "high_value", 1),
        (4, 1, 1, 501.0, 0, old, True, "high_value", 0),
        (5, 1, 0, 0.0, 0, None, False, "low_value", 0),
        (6, 1, 0, 0.0, 0, None, False, "low_value", 0),
    ]


def test_repeated_rows_change_no_clean_figure(spark):
    inputs = Inputs(spark, data_dir("sf0.001"))
    tables = [inputs.raw(t) for t in ("users", "order_items", "products")]
    columns = ["leakage_type", "clean_incidents", "clean_leakage"]
    once = leakage_overstatement(*tables, inputs.as_of)
    twice = leakage_overstatement(*[t.unionByName(t.sample(0.5, 1)) for t in tables], inputs.as_of)
    assert once.select(columns).orderBy("leakage_type").collect() == twice.select(columns).orderBy("leakage_type").collect()
    assert once.count() == 3 and once.where("reported_leakage < clean_leakage").count() == 0
