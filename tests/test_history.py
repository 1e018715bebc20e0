"""Dated addresses, compared with the address of each object on single days."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from addrsync.operators.address import full_address
from addrsync.operators.history import address_history
from addrsync.session import read_tables

from registry_fixture import build

DATED = ("adm_hierarchy", "addr_obj", "houses", "apartments", "units")


def _on(tables, day):
    """The tables as if only the rows in force on ``day`` existed."""
    then = {"reestr_objects": tables["reestr_objects"].withColumn("isactive", F.lit(True)), "object_types": tables["object_types"]}
    for name in DATED:
        rows = tables[name].where((F.col("startdate") <= F.lit(day)) & (F.lit(day) < F.col("enddate")))
        then[name] = rows.withColumn("isactive", F.lit(True))
    return {(r.objectid, r.address) for r in full_address(then).where("address is not null").collect()}


def test_history_holds_the_address_of_every_day(spark, data_root):
    tables = read_tables(spark, os.path.join(data_root, "sf0.001"))
    rows = address_history(tables).collect()
    assert len({(r.objectid, r.valid_from) for r in rows}) == len(rows) and all(r.valid_from < r.valid_to for r in rows)
    for day in (dt.date(2014, 5, 3), dt.date(2019, 11, 30), dt.date(2024, 6, 1)):
        assert {(r.objectid, r.address) for r in rows if r.valid_from <= day < r.valid_to} == _on(tables, day)


def test_periods_follow_the_street_and_end_where_nothing_changes(spark):
    """The street is renamed in 2021 and rewritten unchanged in 2022; the district has a gap in 2023."""
    tables = build(spark)
    street = tables["addr_obj"].where("objectid = 30")

    def version(rows, number, first, last, **changes):
        changes |= {"id": number, "startdate": dt.date.fromisoformat(first), "enddate": dt.date.fromisoformat(last)}
        for name, value in changes.items():
            rows = rows.withColumn(name, F.lit(value))
        return rows

    later = version(street, 11, "2021-01-01", "2022-01-01", name="Новая").unionByName(version(street, 12, "2022-01-01", "2079-06-06", name="Новая"))
    tables["addr_obj"] = tables["addr_obj"].where("objectid <> 30").unionByName(version(street, 3, "2020-01-01", "2021-01-01")).unionByName(later)
    town = tables["adm_hierarchy"].where("objectid = 20")
    parts = version(town, 2, "2020-01-01", "2023-01-01").unionByName(version(town, 7, "2023-02-01", "2079-06-06"))
    tables["adm_hierarchy"] = tables["adm_hierarchy"].where("objectid <> 20").unionByName(parts)
    found = [tuple(map(str, r[1:])) for r in address_history(tables).where("objectid = 30").orderBy("valid_from").collect()]
    assert found == [
        ("2020-01-01", "2021-01-01", "Северная обл., г. Озёрный, пр-кт Мира"),
        ("2021-01-01", "2023-01-01", "Северная обл., г. Озёрный, пр-кт Новая"),
        ("2023-01-01", "2023-02-01", "пр-кт Новая"),
        ("2023-02-01", "2079-06-06", "Северная обл., г. Озёрный, пр-кт Новая"),
    ]


def test_days_on_a_cycle_have_no_address(spark):
    tables = build(spark)
    edges = tables["adm_hierarchy"]
    loop = edges.where("objectid = 20").withColumn("parentobjid", F.lit(40)).withColumn("id", F.lit(99)).withColumn("startdate", F.lit(dt.date(2022, 1, 1)))
    tables["adm_hierarchy"] = edges.unionByName(loop)
    ends = {r.objectid: r.valid_to for r in address_history(tables).collect()}
    assert ends[10] == dt.date(2079, 6, 6) and {ends[k] for k in (20, 30, 40, 50)} == {dt.date(2022, 1, 1)}
