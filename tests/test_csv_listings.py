import csv

import pytest

from parcelwise.sources.csv_listings import import_listings

SCHEMA = "id long, name string, area double, floor int"


def write(path, rows, header=("id", "name", "area", "floor")):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])


def schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


def test_text_and_numbers_come_back_exactly_and_misfits_are_kept_as_text(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # made-up records with every kind of text that CSV files tend to break
    names = [" a ", 'say ""no"" "', "x,y", "line\r\nbreak\n", "　全角１", "nan", "NULL", "\\", "", "\ttab"]
    good = [(i, name, 0.1 + i / 3, i) for i, name in enumerate(names)]
    write(tmp_path / "in" / "1.csv", good[:5] + [(50, "bad, price", "n/a", 1)])
    write(tmp_path / "in" / "2.csv", good[5:] + [(51, "half", 1.5, 2.5), (52, "short")] + [good[0], ("", "", "", "")])
    write(tmp_path / "in" / "3.csv", [])
    got = import_listings(spark, str(tmp_path / "in"), schema(spark), str(tmp_path / "out"))
    expected = [(i, name or None, area, floor) for i, name, area, floor in good] + [good[0], (None,) * 4]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    rejected = sorted(r.record.strip() for r in spark.read.parquet(str(tmp_path / "out" / "rejected")).collect())
    assert rejected == ['50,"bad, price",n/a,1', "51,half,1.5,2.5", "52,short"]


def test_a_header_without_a_declared_column_fails(spark, tmp_path):
    write(tmp_path / "a.csv", [(1, "a", 1.0)], ("id", "name", "area"))
    with pytest.raises(Exception, match="(?i)header"):
        import_listings(spark, str(tmp_path / "a.csv"), schema(spark), str(tmp_path / "out"))
