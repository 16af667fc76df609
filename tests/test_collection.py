"""Missing downloads and republished tables.  Names, files and records are made up for the tests."""

import datetime as dt
import random

from censolake.operators.collection import missing_downloads, republished_tables
from tests.fixtures import files_frame, xlsx_bytes, zip_bytes

ALIASES = "scope string, alias string, canonical string, priority int"
ROWS = "path string, member string, row_no long, fields array<struct<name:string, kind:string, text:string>>"


def test_only_intact_files_count(spark):
    intact = zip_bytes({"a.csv": b"x"})
    day = lambda n: dt.datetime(2024, 1, n)
    listed = [("agua_cngmd2017_dbf.zip", day(2)), ("AGUA_cngmd2017_dbf.zip", day(1)), ("AGUA_cngmd2017_dbf.zip", day(5)), ("cngf_2020_x_microdatos.dbf.zip", day(1)),
              ("cnge2019_agua.xlsx", day(1)), ("cnge2021_agua.xlsx", day(3)), ("notes.pdf", day(1)), ("cngf_2020_list.txt", day(1)), ("suelo_cngmd2017_dbf.zip", day(4))]
    files = [("f/Agua_CNGMD2017_dbf.zip", intact[:20]), ("other/CNGF_2020_x_microdatos.dbf.zip", intact), ("f/cnge_2019_agua_tabulados.xlsx", xlsx_bytes([("s", [["a"]])])),
             ("f/cnge_2021_agua_tabulados.xlsx", b"")]
    aliases = spark.createDataFrame([("archive", "agua", "agua_potable", 1)], ALIASES)
    published = spark.createDataFrame(listed, "name string, listed_at timestamp")
    missing, unknown = missing_downloads(published, files_frame(spark, files), aliases)
    assert {r.target: tuple(r)[1:] for r in missing.collect()} == {
        "cngmd_2017_agua_potable_microdatos.dbf.zip": ("archive", "damaged", 2, 3, day(1), day(5)),
        "cnge_2021_agua_tabulados.xlsx": ("workbook", "damaged", 1, 1, day(3), day(3)),
        "cngmd_2017_suelo_microdatos.dbf.zip": ("archive", "absent", 1, 1, day(4), day(4))}
    assert {r.name for r in unknown.collect()} == {"notes.pdf", "cngf_2020_list.txt"}
    repaired, _ = missing_downloads(published, files_frame(spark, [*files, ("g/agua_cngmd2017_dbf.zip", intact)]), aliases)
    assert repaired.count() == missing.count() - 1


def test_shared_records_equal_brute_force(spark):
    rng = random.Random(8)
    tables = {}
    for i in range(40):
        base = rng.choice([*tables.values()]) if tables and rng.random() < 0.6 else []
        rows = [r for r in base if rng.random() < 0.7] + [(rng.choice("ab"), rng.choice([None, "null", str(rng.randint(0, 60))])) for _ in range(rng.randint(0, 12))]
        tables[f"z{i // 2}.zip", f"m{i % 2}.csv"] = rows
    field = lambda name, value: (rng.choice([name, name.upper()]), rng.choice(["int", "string"]), value)
    rows = [(*table, i, [field(name, value), field("k", "1")]) for table, held in tables.items() for i, (name, value) in enumerate(held)]
    for share in (0.5, 0.3, 1.0):
        want = {}
        for a, x in tables.items():
            for b, y in tables.items():
                x, y = set(x), set(y)
                if a[0] < b[0] and x and y and len(x & y) >= share * min(len(x), len(y)):
                    want[a + b] = (len(x), len(y), len(x & y), len(x & y) / min(len(x), len(y)))
        got = {tuple(r)[:4]: tuple(r)[4:] for r in republished_tables(spark.createDataFrame(rows, ROWS), share).collect()}
        assert got == want and want
    assert republished_tables(spark.createDataFrame([], ROWS)).count() == 0
