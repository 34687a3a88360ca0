"""Jobs that write: layouts, samples, request runs and merges."""

from __future__ import annotations

import glob
import gzip

from pyspark.sql import functions as F

from geocount.config import OUTPUT_DIR_KEY, local_path
from geocount.plans import jobs
from geocount.plans.outputs import job_dir
from geocount.plans.requests import validate_requests
from geocount.sources.lines import read_text_lines
from geocount.sources.tables import read_checkins
from tests.conftest import data_root


def _sf(name="sf0.01"):
    return f"{data_root()}/{name}"


def test_layouts_are_sorted_and_replaced(spark):
    returned = jobs.prepare_layouts_job(spark, _sf())
    out = job_dir(spark, _sf(), "layouts")
    jobs.prepare_layouts_job(spark, _sf())
    by_user = read_checkins(spark, f"{out}/layouts/by_user")
    by_time = read_checkins(spark, f"{out}/layouts/by_time")
    n = returned.count()
    assert by_user.count() == n == by_time.count()
    keys = [(r.user_id, r.ts) for r in by_user.collect()]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] is not None, k[1]))
    times = [r.ts for r in by_time.collect()]
    assert times == sorted(times)
    assert by_user.exceptAll(by_time).count() == 0
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() + n == spark.read.parquet(f"{_sf()}/checkin_lines.parquet").count()


def test_sample_size_subset_and_seed(spark):
    first = jobs.sample_checkins_job(spark, _sf(), n=1000, seed=7).collect()
    again = jobs.sample_checkins_job(spark, _sf(), n=1000, seed=7).collect()
    assert abs(len(first) - 1000) <= 5 * 1000 ** 0.5
    assert sorted(first) == sorted(again)
    lines = {(r.line_id, r.value) for r in spark.read.parquet(f"{_sf()}/checkin_lines.parquet").collect()}
    assert {(r.line_id, r.value) for r in first} <= lines
    files = glob.glob(local_path(job_dir(spark, _sf(), "sample", "lines")) + "/part-*.gz")
    assert len(files) == 1
    text = gzip.open(files[0], "rt", newline="\n").read().split("\n")[:-1]
    assert sorted(text) == sorted(r.value for r in again)
    back = read_text_lines(spark, files[0])
    assert back.count() == len(again)


def test_request_validation(spark):
    requests = spark.read.parquet(f"{_sf()}/neighbor_requests.parquet")
    checked = {r.request_id: r for r in validate_requests(requests).collect()}
    valid = {i for i, r in checked.items() if r.reason is None}
    by_text = {(r.dt, r.km): r.reason is None for r in checked.values()}
    assert by_text[("20220415", "5")] and by_text[(" 20220415", "5")] and by_text[("20220415", "1e1")]
    assert by_text[("20220415120000", " 1 ")]
    for bad in [("20221301", "5"), ("20220230", "5"), ("2022-04-15", "5"), ("202204151200", "5"),
                ("", "5"), ("20220415", "0"), ("20220415", "-1"), ("20220415", "abc"), ("20220415", "5km"),
                ("20220415", None)]:
        assert not by_text[bad], bad
    assert len(valid) >= 15


def test_requests_resume_without_redoing(spark):
    first = jobs.neighbor_requests_run_job(spark, _sf())
    n = first.count()
    out = job_dir(spark, _sf(), "requests")
    done_before = spark.read.parquet(f"{out}/done").count()
    second = jobs.neighbor_requests_run_job(spark, _sf())
    assert second.count() == n
    assert spark.read.parquet(f"{out}/done").count() == done_before
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.where(F.col("reason").isNull()).count() == 0 and rejected.count() > 0


def test_outputs_follow_the_session_setting(spark, scratch_dir):
    old = spark.conf.get(OUTPUT_DIR_KEY, None)
    spark.conf.set(OUTPUT_DIR_KEY, f"{scratch_dir}/elsewhere")
    try:
        jobs.dedup_checkins_job(spark, _sf("sf0.001"))
        assert glob.glob(f"{scratch_dir}/elsewhere/*/*/dedup_checkins")
    finally:
        if old is None:
            spark.conf.unset(OUTPUT_DIR_KEY)
        else:
            spark.conf.set(OUTPUT_DIR_KEY, old)


def test_every_valid_request_gets_a_report(spark):
    from geocount.config import local_path

    jobs.neighbor_requests_run_job(spark, _sf())
    folder = local_path(job_dir(spark, _sf(), "requests", "reports"))
    names = {p.rsplit("=", 1)[-1] for p in glob.glob(f"{folder}/report=*")}
    # 20210228 lies before every check-in: its report is the header alone.
    assert "num_neighbors_20210228_5.0.csv" in names
    body = "".join(open(p, newline="").read() for p in sorted(glob.glob(f"{folder}/report=num_neighbors_20210228_5.0.csv/part-*")))
    assert body == "CustomerId;number of neighbors\r\n"
