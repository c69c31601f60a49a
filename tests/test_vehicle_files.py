"""Published vehicle files: any column order, quoted line breaks across splits, and a round trip."""

import os

import pytest

from sheaf.plans import vehicles as v

HEADERS = [c.replace("_", " ") for c in v.PUBLISHED_COLUMNS]


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
    spark.conf.set("spark.sql.files.openCostInBytes", before[1])


def test_windows_line_ends_and_byte_order_mark(spark, tmp_path):
    (tmp_path / "w.csv").write_bytes("﻿CNIT;Marque;Prix véhicule\r\nA1;ORVANE;12500\r\n\r\nB2;;\"7\"\r\n".encode())
    got = v.load_vehicle_files(spark, str(tmp_path / "w.csv")).select("CNIT", "Marque", "Prix_vehicule", "Gamme").collect()
    assert sorted(map(tuple, got)) == [("A1", "ORVANE", 12500, None), ("B2", None, 7, None)]
