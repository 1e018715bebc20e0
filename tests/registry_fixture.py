"""A tiny registry built in memory: one address chain with every label kind.

The places, numbers and names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

OPEN = dt.date(2079, 6, 6)
START = dt.date(2020, 1, 1)

REESTR = "objectid bigint, objectguid string, changeid bigint, levelid bigint, createdate date, updatedate date, isactive boolean, region int"
EDGES = ("id bigint, objectid bigint, parentobjid bigint, changeid bigint, regioncode string, path string, previd bigint, nextid bigint, "
         "updatedate date, startdate date, enddate date, isactive boolean, region int")
ADDR = ("id bigint, objectid bigint, objectguid string, changeid bigint, name string, typename string, level bigint, opertypeid bigint, "
        "previd bigint, nextid bigint, updatedate date, startdate date, enddate date, isactual boolean, isactive boolean, region int")
HOUSES = ("id bigint, objectid bigint, objectguid string, changeid bigint, housenum string, addnum1 string, addnum2 string, housetype bigint, "
          "addtype1 bigint, addtype2 bigint, opertypeid bigint, previd bigint, nextid bigint, updatedate date, startdate date, enddate date, "
          "isactual boolean, isactive boolean, region int")
APTS = ("id bigint, objectid bigint, objectguid string, changeid bigint, number string, aparttype bigint, opertypeid bigint, previd bigint, "
        "nextid bigint, updatedate date, startdate date, enddate date, isactual boolean, isactive boolean, region int")
UNITS = ("kind string, id bigint, objectid bigint, objectguid string, changeid bigint, number string, roomtype bigint, opertypeid bigint, "
         "previd bigint, nextid bigint, updatedate date, startdate date, enddate date, isactual boolean, isactive boolean, region int")
TYPES = ("dict string, id bigint, level bigint, shortname string, name string, description string, isactive boolean, startdate date, "
         "enddate date, updatedate date")
PARAMS = ("id bigint, objectid bigint, changeid bigint, changeidend bigint, typeid bigint, value string, updatedate date, startdate date, "
          "enddate date, region int")
CATALOG = "objectid bigint, name string, is_active boolean"

# objectid, parent, level
CHAIN = [(10, 0, 1), (20, 10, 5), (30, 20, 8), (40, 30, 10), (50, 40, 11)]


def build(spark, inactive_registry=(), no_place_row=(), extra_edges=(), catalog=((20, True),)):
    reestr = [(o, f"00000000-0000-0000-0000-{o:012d}", 1, lv, START, START, o not in inactive_registry, 61) for o, _, lv in CHAIN]
    paths = {10: "10", 20: "10.20", 30: "10.20.30", 40: "10.20.30.40", 50: "10.20.30.40.50"}
    edges = [(i + 1, o, p, 1, "61", paths[o], 0, None, START, START, OPEN, True, 61) for i, (o, p, _) in enumerate(CHAIN)]
    edges += [(100 + i, o, p, 1, "61", None, 0, None, START, START, OPEN, True, 61) for i, (o, p) in enumerate(extra_edges)]
    places = [(1, 10, "g10", 1, "Северная", "обл", 1), (2, 20, "g20", 1, "Озёрный", "г", 5), (3, 30, "g30", 1, "Мира", "пр-кт", 8)]
    addr = [(i, o, g, c, n, t, lv, 10, 0, None, START, START, OPEN, True, o not in no_place_row, 61) for i, o, g, c, n, t, lv in places]
    houses = [(4, 40, "g40", 1, "7", "2", None, 2, 10, None, 10, 0, None, START, START, OPEN, True, True, 61)]
    apts = [(5, 50, "g50", 1, "15", 1, 10, 0, None, START, START, OPEN, True, True, 61)]
    types = [
        ("addr_obj_types", 1, 1, "обл", "Область", None, True, START, OPEN, START),
        ("addr_obj_types", 2, 5, "г", "Город", None, True, START, OPEN, START),
        ("addr_obj_types", 3, 8, "пр-кт", "Проспект", None, True, START, OPEN, START),
        ("house_types", 2, None, "д", "Дом", None, True, START, OPEN, START),
        ("house_types", 10, None, "к.", "Корпус", None, True, START, OPEN, START),
        ("apartment_types", 1, None, "кв", "Квартира", None, True, START, OPEN, START),
        ("room_types", 1, None, "ком", "Комната", None, True, START, OPEN, START),
    ]
    params = [(1, 40, 1, 0, 5, "123456", START, START, OPEN, 61)]
    return {
        "reestr_objects": spark.createDataFrame(reestr, REESTR),
        "adm_hierarchy": spark.createDataFrame(edges, EDGES),
        "addr_obj": spark.createDataFrame(addr, ADDR),
        "houses": spark.createDataFrame(houses, HOUSES),
        "apartments": spark.createDataFrame(apts, APTS),
        "units": spark.createDataFrame([], UNITS),
        "houses_params": spark.createDataFrame(params, PARAMS),
        "object_types": spark.createDataFrame(types, TYPES),
        "seed_catalog": spark.createDataFrame([(o, "seed", a) for o, a in catalog], CATALOG),
    }
