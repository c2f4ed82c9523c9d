"""Extracts of four formats give one typed table, and every faulty row is kept."""

import os

from pyspark.sql import functions as F

from clinarc.sources import intake
from clinarc.sources.landing import land_lines


def test_line_numbers_of_a_file_read_by_many_tasks(spark, scratch):
    folder = f"{scratch}/in"
    os.makedirs(folder)
    texts = [("", "é" * (n % 37), f"line {n}")[n % 3] for n in range(3000)]
    for name, end in (("unix", "\n"), ("dos", "\r\n")):
        with open(f"{folder}/{name}.txt", "w", newline="") as file:
            file.write(end.join(texts))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        lines = land_lines(spark, folder, f"{scratch}/out")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert spark.read.parquet(f"{scratch}/out").select("_range").distinct().count() > 10
    for name in ("unix", "dos"):
        rows = lines.where(F.col("filename").endswith(f"{name}.txt")).orderBy("row_number").collect()
        assert [(r["row_number"], r["line"]) for r in rows] == list(enumerate(texts, 1))


def test_reading_one_entity_repeats_no_work(spark, scratch):
    # Made-up objects of two entities.
    for entity in ("supplies", "claims"):
        folder = f"{scratch}/in/format=json/entity={entity}"
        os.makedirs(folder)
        with open(f"{folder}/{entity}.txt", "w") as file:
            file.write('{"ID": "1", "CODE": "7"}\n')
    rows = intake.text_rows(land_lines(spark, f"{scratch}/in", f"{scratch}/out"), "claims")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    # The lines of all entities aren't counted again, and an object is parsed once, not once a cell.
    assert "Window" not in plan and "Aggregate" not in plan
    assert plan.count("from_json(MapType") == 1
    assert [r["cells"][0] for r in rows.collect()] == ["1"]


def test_four_formats_of_supplies(spark, scratch):
    """Made-up supplies with one good row, a short one and four that don't fit, in each format."""
    header = ["DATE", "PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION", "QUANTITY"]
    rows = [
        ["2020-01-01", " p1 ", "NULL", "007", 'Gauze, "fine" | soft', "2"],
        ["2020-01-02", "p2"],
        ["yesterday", "p3", "", "1", "Mask", "2"],
        ["2020-01-04", "p4", "", "1", "Mask", "many"],
        ["2020-01-05", "p5", "", "1", "Mask", "1", "surplus"],
    ]

    def quoted(cells, separator):
        return separator.join('"' + c.replace('"', '""') + '"' if separator in c or '"' in c else c for c in cells)

    files = {f: [quoted(r, s) for r in [header, *rows]] for f, s in (("csv", ","), ("pipe", "|"))}
    table = spark.createDataFrame([(*(r + [None] * 6)[:6], r[6:]) for r in rows], ", ".join(f"{c} string" for c in header) + ", extra array<string>")
    files["json"] = [r[0] for r in table.select(F.to_json(F.struct("*"))).collect()] + ['{"DATE": "2020-01-06", "PAT']
    for fmt, lines in files.items():
        folder = f"{scratch}/text/format={fmt}/entity=supplies"
        os.makedirs(folder)
        with open(f"{folder}/supplies.txt", "w") as file:
            file.write("\n".join(lines) + "\n\n")
    lines = land_lines(spark, f"{scratch}/text", f"{scratch}/lines")
    table.coalesce(1).write.parquet(f"{scratch}/parquet")
    got = intake.text_rows(lines, "supplies").unionByName(intake.parquet_rows(spark, f"{scratch}/parquet", "supplies"))
    found = {}
    for r in intake.checked(got, "supplies").orderBy("src_row_number").collect():
        found.setdefault((r["format"], r["loaded"]), []).append(r)
    for fmt in intake.FORMATS:
        assert [(str(r["date"]), r["patient"], r["encounter"], r["code"], r["description"], r["quantity"], r["content"]) for r in found[fmt, True]] == [
            ("2020-01-01 00:00:00", "p1", None, "007", 'Gauze, "fine" | soft', 2, None), ("2020-01-02 00:00:00", "p2", None, None, None, None, None)]
        reasons = ["DATE is no timestamp", "QUANTITY is no decimal", "more cells than columns"] + ["not an object"] * (fmt == "json")
        assert [r["reason"] for r in found[fmt, False]] == reasons
        first = 4 if fmt in ("csv", "pipe") else 3
        assert [r["src_row_number"] for r in found[fmt, False]] == list(range(first, first + len(reasons)))
        assert all(r["content"] for r in found[fmt, False])
