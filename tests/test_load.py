"""The warehouse load against a row-by-row reading of its rules in pandas."""

from __future__ import annotations

import contextlib
import io
import os
import subprocess
import sys
from datetime import date, datetime

import pandas as pd
import pytest
from ledgerlens.sources.tables import TRANSACTIONS, read_datasets


def _bad_date(v) -> bool:
    if v is None:
        return False
    t = v.strip()
    if t == "":
        return False
    try:
        return len(t) != 10 or date.fromisoformat(t).isoformat() != t
    except ValueError:
        return True


RELOAD = """
import sys
from datetime import datetime
from ledgerlens.plans.load import append_delivery, load_folder, warehouse_load
from ledgerlens.sources.tables import TRANSACTIONS, read_datasets
from ledgerlens.session import local_session
from ledgerlens.sources.warehouse import Warehouse
spark = local_session(cores=4)
warehouse = Warehouse(spark, "bank", sys.argv[2])
load_folder(spark, sys.argv[1], warehouse, load_ts=datetime(2025, 7, 1))
warehouse.table("dim_bureau").write.parquet(sys.argv[3])
"""


def test_another_process_can_load_at_the_same_location(spark, sf0001, tmp_path):
    tables = []
    for run in ("first", "second"):
        command = [sys.executable, "-c", RELOAD, sf0001, str(tmp_path / "warehouse"), str(tmp_path / run)]
        subprocess.run(command, check=True, cwd=tmp_path, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
        tables.append(sorted(map(str, spark.read.parquet(str(tmp_path / run)).collect())))
    assert tables[0] == tables[1] != []
