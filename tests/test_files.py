"""File readers and writers, round-tripped through files written here."""

from __future__ import annotations

from pyspark.sql import functions as F

from skein.sources import files as FS


def test_delimited_keeps_trailing_empty_fields(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("1\tx\t\n2\t\t\n")
    rows = sorted(r.fields for r in FS.read_delimited(spark, [str(tmp_path / "a.tsv")]).collect())
    assert rows == [["1", "x", ""], ["2", "", ""]]


def test_manifest_sales_and_covariates(spark, tmp_path):
    (tmp_path / "h1.csv").write_text("1,1,2013-3-9,845.2,FALSE\n")
    (tmp_path / "h2.csv").write_text("1,2,2012-11-05,10.0,TRUE\n")
    (tmp_path / "manifest.txt").write_text(f"{tmp_path}/h1.csv {tmp_path}/h2.csv\n")
    df = FS.read_manifest(spark, str(tmp_path / "manifest.txt"), FS.SALES_SCHEMA)
    assert sorted((r.dept, r.date, r.weekly_sales) for r in df.collect()) == \
        [(1, "2013-3-9", 845.2), (2, "2012-11-05", 10.0)]
    (tmp_path / "cov.csv").write_text("1,2013-03-08,40.1,3.2,NA,1.0,NA,NA,NA,211.0,8.1,FALSE\n")
    cov = FS.read_covariates(spark, [str(tmp_path / "cov.csv")]).first()
    assert cov.markdown1 is None and cov.markdowns == [None, 1.0, None, None, None]


def test_documents_images_and_forecast_file(spark, tmp_path):
    docs = tmp_path / "docs"
    docs.mkdir()
    (docs / "a.txt").write_text("First line.\nSecond line.")
    (docs / "b.txt").write_text("")
    got = {r.path.rsplit("/", 1)[-1]: r.text for r in FS.read_documents(spark, [str(docs)]).collect()}
    assert got == {"a.txt": "First line.\nSecond line.", "b.txt": ""}
    imgs = tmp_path / "imgs"
    imgs.mkdir()
    (imgs / "p.bin").write_bytes(b"\x00\x01")
    manifest = spark.createDataFrame([("p.bin", 2), ("missing.bin", 1)], "path string, true_count int")
    joined = {r.path: r.content for r in FS.read_images(spark, manifest, str(imgs)).collect()}
    assert joined["p.bin"] == bytearray(b"\x00\x01") and joined["missing.bin"] is None
    fc = spark.createDataFrame([("1_1_2013-03-12", 98765.43, True), ("1_1_2013-03-19", 1.0, False)],
                               "Id string, Weekly_Sales double, predicted boolean")
    out = FS.write_forecast(fc, str(tmp_path / "fc"))
    back = spark.read.option("header", True).csv(out).collect()
    assert [(r.Id, r.Weekly_Sales) for r in back] == [("1_1_2013-03-12", "98765.43")]


def test_records_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", [1.5])], "k long, v string, xs array<double>")
    path = FS.write_records(df, str(tmp_path / "rec"))
    assert spark.read.parquet(path).collect() == df.collect()
    (tmp_path / "t.csv").write_text("a,b\n1,x\n2,y\n")
    inferred = FS.read_csv_inferred(spark, str(tmp_path / "t.csv"))
    assert dict(inferred.dtypes) == {"a": "int", "b": "string"}
