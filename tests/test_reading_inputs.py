"""CSV input by column name, time parsing in other time zones, and results that stay readable."""

import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

from tremorwatch.config import MEASUREMENTS
from tremorwatch.operators import reports
from tremorwatch.plans import jobs
from tremorwatch.plans.workspace import Workspace
from tremorwatch.sources import telemetry
from tremorwatch.sources.csv_files import read_telemetry_csv
from tremorwatch.sources.digests import row_digest


COLUMNS = "prod_temp,seq,extra,site_id,recorded_at,ingested_at,inj_flow,prod_flow,inj_whp,prod_whp,inj_temp,is_producing"
TIME = "2021-03-28 02:30:00.000001"


def test_csv_files_with_their_own_column_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{COLUMNS}\n60.5,7,x,700001,{TIME},{TIME},1,2,3,4,5,1\n")
    other = "seq,cum_volume,inj_whp,site_id,recorded_at,ingested_at,inj_flow,prod_flow,prod_whp,inj_temp,is_producing,prod_temp,cum_inj_energy"
    (tmp_path / "b.csv").write_text(f"\ufeff{other}\n8,1e3,3.5,700001,,{TIME},NaN,,4,5,1,61,\n", encoding="utf-8")
    with gzip.open(tmp_path / "c.csv.gz", "wt") as out:
        out.write(f"{other}\n9,1,2,3,{TIME},{TIME},4,5,6,7,8,9,10\n")
    (tmp_path / "d.csv").write_text("")
    got = {r.seq: r for r in read_telemetry_csv(spark, str(tmp_path)).collect()}
    assert sorted(got) == [7, 8, 9]
    assert (got[7].site_id, got[7].prod_temp, got[7].inj_whp, got[7].cum_volume) == (700001, 60.5, 3.0, None)
    assert got[7].recorded_at == dt.datetime(2021, 3, 28, 2, 30, 0, 1)
    assert (got[8].inj_whp, got[8].cum_volume, got[8].recorded_at, got[8].prod_flow) == (3.5, 1000.0, None, None)
    assert (got[9].prod_whp, got[9].cum_inj_energy) == (6.0, 10.0)


@pytest.mark.parametrize("time", ("2021", "2021-03-28 02:30:00", "28/03/2021 02:30", "2021-02-30 10:00:00.000000", "n/a", " "))
def test_csv_times_in_another_form_fail_by_their_text(spark, tmp_path, time):
    (tmp_path / "a.csv").write_text(f"{COLUMNS}\n60.5,7,x,700001,{time},{TIME},1,2,3,4,5,1\n")
    with pytest.raises(Exception, match=f"'{time}' is not a time"):
        read_telemetry_csv(spark, str(tmp_path)).collect()


def test_csv_without_a_column_or_with_text_for_a_number_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{COLUMNS}\n60.5,seven,x,700001,{TIME},{TIME},1,2,3,4,5,1\n")
    with pytest.raises(Exception, match="'seven' is no bigint in column seq"):
        read_telemetry_csv(spark, str(tmp_path)).collect()
    (tmp_path / "b.csv").write_text("seq,site_id\n1,2\n")
    with pytest.raises(ValueError, match="recorded_at"):
        read_telemetry_csv(spark, str(tmp_path))


def test_imported_catalogue_merges_revisions_of_several_files(spark, tmp_path):
    names = "event_id,revision,site_id,occurred_at,magnitude,mag_type,depth_km,east_km,north_km,status,published_at"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(f'remark,{names}\n"a, ""b""\n1,2,3",1,1,5,{TIME},0.4, ml ,1,2,3,preliminary,{TIME}\n')
    (tmp_path / "in" / "b.csv").write_text(f"{names}\n1,2,5,{TIME},0.7, Mw ,1,2,3, ,{TIME}\n2,1,5,{TIME},0.7,ML,1,2,3,rejected,{TIME}\n")
    got = jobs.import_catalogue_csv(spark, str(tmp_path / "in"), str(tmp_path / "tables")).collect()
    assert [(r.event_id, r.revision, r.magnitude, r.mag_type, r.status) for r in got] == [(1, 2, 0.7, "MW", None)]


def test_later_jobs_read_the_ingested_table_until_telemetry_changes(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(f"{COLUMNS}\n60.5,7,x,700001,{TIME},{TIME},1,2,3,4,5,1\n")
    tables = str(tmp_path / "tables")
    stored = jobs.import_telemetry_csv(spark, str(tmp_path / "in"), tables)
    files = Workspace(spark, tables).readings.inputFiles()
    assert files == stored.inputFiles() and "month=2021-03" in files[0]
    spark.read.parquet(f"{tables}/telemetry.parquet").withColumn("seq", F.lit(8).cast("long")).write.mode("append").parquet(f"{tables}/telemetry.parquet")
    changed = Workspace(spark, tables).readings
    assert "month=" not in changed.inputFiles()[0] and sorted(r.seq for r in changed.collect()) == [7, 8]


def test_digest_ignores_the_order_of_rows(spark):
    rows = spark.createDataFrame([(i % 50, str(i)) for i in range(200)], "a int, b string")
    assert row_digest(rows) == row_digest(rows.repartition(7).orderBy(F.desc("b")).select("b", "a"))
    assert row_digest(rows) != row_digest(rows.where("b != '3'")) != row_digest(rows.unionByName(rows).unionByName(rows))


def test_held_upload_table_survives_a_second_run(spark, sf0001):
    held = jobs.ingest_uploads(spark, sf0001)
    assert dict(held.dtypes)["upload_id"] == "bigint"
    again = jobs.ingest_uploads(spark, sf0001)
    assert held.count() == again.count() > 0


def _readings_twice(spark):
    """200 made-up readings, each of them twice."""
    time = "timestamp_ntz'2021-03-28 00:00:00' + make_dt_interval(0, 0, id % 200)"
    return spark.range(400).selectExpr("id % 200 AS seq", "id % 3 AS site_id", f"{time} AS recorded_at", f"{time} AS ingested_at",
                                       *[f"double(id % 200) AS {c}" for c in MEASUREMENTS])


def test_cleaning_takes_more_tasks_for_more_rows(spark, monkeypatch):
    """Otherwise each task's memory grows with the table."""
    raw = _readings_twice(spark)
    expected = row_digest(telemetry.clean_readings(raw))
    monkeypatch.setattr(telemetry, "ROWS_PER_TASK", 20)
    cleaned = telemetry.clean_readings(raw)
    assert cleaned.rdd.getNumPartitions() == 20 and row_digest(cleaned) == expected


def test_storing_and_reporting_take_more_tasks_for_more_rows(spark, monkeypatch, tmp_path):
    raw = _readings_twice(spark)
    expected = row_digest(telemetry.clean_readings(raw)), row_digest(reports.reading_quality_report(raw))
    monkeypatch.setattr(telemetry, "ROWS_PER_TASK", 20)
    telemetry.ingest_telemetry(raw, str(tmp_path / "readings"), str(tmp_path / "undated"))
    stored = telemetry.read_readings(spark, str(tmp_path / "readings"))
    assert len({name.rsplit("/part-", 1)[1].split("-")[0] for name in stored.inputFiles()}) > 8  # tasks that wrote; the session's own number is 8
    assert (row_digest(stored), row_digest(reports.reading_quality_report(raw))) == expected


def test_quality_report_is_dealt_out_by_size(spark, monkeypatch, capsys):
    raw = _readings_twice(spark)
    monkeypatch.setattr(telemetry, "ROWS_PER_TASK", 20)
    reports.reading_quality_report(raw).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
