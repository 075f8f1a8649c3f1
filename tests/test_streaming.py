"""Streaming jobs: results equal the batch jobs across triggers, restarts and re-listed input."""

from __future__ import annotations

import datetime
import io
import os
import tempfile
import zipfile

import pytest

from adlens.operators import changes as CH
from adlens.operators import cleaning as C
from adlens.plans import exports
from adlens.sources import exports as X
from adlens.sources.tables import LISTING_SCHEMA
from adlens.plans import streams
from adlens.streaming import jobs as J
from adlens.streaming import sources as S
from tests.rows import deliveries, delivery_row, staging, staging_row


def _land(df, folder, name):
    df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, name))


def _feed_parts(spark):
    first = [
        delivery_row(10, 1, "2023-01-02 10:00:00", "U", 1, roi="5.00"),
        delivery_row(12, 1, "2023-01-02 11:00:00", "D", 2),
        delivery_row(14, 1, "2023-01-02 08:00:00", "U", 4, roi="1.00"),
    ]
    second = [
        delivery_row(11, 2, "2023-01-01 09:00:00", "U", 1, roi="9.00"),  # late: older than delivery 10
        delivery_row(12, 1, "2023-01-02 11:00:00", "D", 2),  # replay from the first part
        delivery_row(13, 2, "2023-01-03 12:00:00", "U", 3, acquisition_cost="$-"),
    ]
    third = [
        delivery_row(15, 3, "2023-01-03 08:00:00", "D", 4),
        delivery_row(16, 3, "2023-01-04 08:00:00", "U", 4, roi="2.00"),
        delivery_row(17, 3, "2023-01-04 09:00:00", "U", 7, roi="7.00"),
    ]
    return [deliveries(spark, p) for p in (first, second, third)]


@pytest.mark.parametrize("compact_every", [1, 2, 32])
def test_stream_upsert_survives_restart(spark, compact_every):
    root = tempfile.mkdtemp(prefix="stream-upsert-")
    landing, target, ckpt = (os.path.join(root, x) for x in ("landing", "target", "ckpt"))
    clean = C.clean_campaigns(staging(spark, [staging_row(1), staging_row(2), staging_row(3)]))
    parts = _feed_parts(spark)
    _land(parts[0], landing, "part1")
    J.stream_campaign_upsert(clean, S.delivery_stream(spark, landing, max_files_per_trigger=1), target, ckpt, compact_every)
    after_first = {r["campaign_id"] for r in J.current_campaigns(spark, target).collect()}
    assert after_first == {1, 3, 4}
    # stop, more files arrive, restart from the same checkpoint
    _land(parts[1], landing, "part2")
    _land(parts[2], landing, "part3")
    J.stream_campaign_upsert(clean, S.delivery_stream(spark, landing, max_files_per_trigger=1), target, ckpt, compact_every)
    streamed = sorted(map(tuple, J.current_campaigns(spark, target).collect()))
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2])
    batch = sorted(map(tuple, CH.upsert_campaign_deliveries(clean, whole).collect()))
    assert streamed == batch


@pytest.mark.parametrize("compact_every", [2, 32])
def test_streamed_history_equals_the_batch_history_after_late_changes_and_restarts(spark, compact_every):
    root = tempfile.mkdtemp(prefix="stream-history-")
    landing, target, ckpt = (os.path.join(root, x) for x in ("landing", "target", "ckpt"))
    clean = C.clean_campaigns(staging(spark, [staging_row(1), staging_row(2), staging_row(3)]))
    so_far = None
    for number, part in enumerate(_feed_parts(spark)):
        _land(part, landing, f"part{number}")
        J.stream_campaign_upsert_history(clean, S.delivery_stream(spark, landing), target, ckpt, compact_every)
        so_far = part if so_far is None else so_far.unionByName(part)
        history = J.version_history(spark, target)
        expected = CH.campaign_version_history(clean, so_far)
        assert history.columns == expected.columns
        assert sorted(map(repr, history.collect())) == sorted(map(repr, expected.collect()))
        current = sorted(map(repr, J.current_campaigns(spark, f"{target}/current").collect()))
        assert current == sorted(map(repr, history.where("is_current").select(*clean.columns).collect()))
    # Doing the last batch again, as after a lost driver, changes nothing.
    before = sorted(map(repr, history.collect()))
    J.extend_history(spark, part, target, 2, compact_every)
    assert sorted(map(repr, J.version_history(spark, target).collect())) == before


def test_stream_dedup_and_hourly_counts_across_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-feed-")
    landing = os.path.join(root, "landing")
    parts = _feed_parts(spark)
    dedup_out, dedup_ckpt = os.path.join(root, "dedup"), os.path.join(root, "dedup_ckpt")
    hour_out, hour_ckpt = os.path.join(root, "hours"), os.path.join(root, "hours_ckpt")
    for i, part in enumerate(parts):
        _land(part, landing, f"part{i}")
        J.stream_delivery_dedup(S.delivery_stream(spark, landing), dedup_out, dedup_ckpt)
        J.stream_deliveries_per_hour(S.delivery_stream(spark, landing), hour_out, hour_ckpt)
    ids = sorted(r["delivery_id"] for r in spark.read.parquet(dedup_out).collect())
    assert ids == [10, 11, 12, 13, 14, 15, 16, 17]
    hours = {(r["window_start"], r["op"]): r["deliveries"] for r in J.latest_snapshot(spark, hour_out).collect()}
    assert hours[(datetime.datetime(2023, 1, 1, 9), "U")] == 1  # the late change counts in its own hour
    assert hours[(datetime.datetime(2023, 1, 2, 11), "D")] == 1  # the replay counts once
    assert sum(hours.values()) == 8


def _csv_bytes(lines, crlf=False):
    end = "\r\n" if crlf else "\n"
    return (end.join(lines) + end).encode("utf-8")


HEADER = X.EXPORT_HEADER_LINE
# Made-up exported records: quoted commas, doubled quotes, empty fields, a short record.
GOOD = '100,"Acme, Inc.",Email,Men 18-24,30 days,Email,0.05,"$1,000.00",2.50,Northbridge,English,100,1000,5,Foodies,2021-03-15'
QUOTED = '101,"Say ""Hi"" Ltd",Search,,30 days,Video,0.07,"$2,500.00",1.25,Eastmere,French,,2000,7,Foodies,2021-04-01'
SHORT = "102,Short Co,Email,Men 18-24,30 days,Email,0.05"
# Made up: an opening quote that is never closed swallows the rest of the line.
OPEN_QUOTE = '103,"Open Quote Co,Email,Men 18-24,30 days,Email,0.05,$1,2.50,Eastmere,English,1,2,3,Foodies,2021-01-01'



def _listing(spark, files):
    now = datetime.datetime(2023, 1, 1, tzinfo=datetime.timezone.utc)
    return spark.createDataFrame([(p, now, len(c), c) for p, c in files], LISTING_SCHEMA)


def _zip(name, content):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(name, content)
    return buf.getvalue()


def test_export_parsing_plain_zipped_and_malformed(spark):
    files = [
        ("exports/a.csv", _csv_bytes([HEADER, GOOD, QUOTED, GOOD])),
        ("exports/b.csv", _csv_bytes([HEADER, QUOTED, SHORT, OPEN_QUOTE], crlf=True)),
        ("exports/c.csv.zip", _zip("c.csv", _csv_bytes([HEADER, GOOD]))),
    ]
    listing = _listing(spark, files)
    rows = X.ingest_export_files(listing).collect()
    assert len(rows) == 5
    quoted = [r for r in rows if r["campaign_id"] == 101]
    assert quoted[0]["company"] == 'Say "Hi" Ltd' and quoted[0]["target_audience"] is None
    assert quoted[0]["clicks"] is None and quoted[0]["campaign_date"] == "2021-04-01"
    good = [r for r in rows if r["campaign_id"] == 100]
    assert good[0]["company"] == "Acme, Inc." and good[0]["acquisition_cost"] == "$1,000.00"
    assert {r["source_path"] for r in rows} == {"exports/a.csv", "exports/b.csv", "exports/c.csv.zip"}
    audit = {r["path"]: r for r in X.export_file_audit(listing).collect()}
    assert (audit["exports/a.csv"]["records"], audit["exports/a.csv"]["duplicate_records"]) == (3, 1)
    assert (audit["exports/b.csv"]["records"], audit["exports/b.csv"]["bad_records"]) == (3, 2)
    assert audit["exports/c.csv.zip"]["zipped"] and audit["exports/c.csv.zip"]["records"] == 1
    bad = X.rejected_export_records(listing).collect()
    assert sorted((r["path"], r["fields"]) for r in bad) == [("exports/b.csv", 2), ("exports/b.csv", 7)]


def test_stream_export_ingest_once_per_path(spark):
    root = tempfile.mkdtemp(prefix="stream-exports-")
    landing, sink, ckpt = (os.path.join(root, x) for x in ("landing", "sink", "ckpt"))
    a = ("exports/a.csv", _csv_bytes([HEADER, GOOD, QUOTED]))
    b = ("exports/b.csv.zip", _zip("b.csv", _csv_bytes([HEADER, GOOD])))
    c = ("exports/c.csv", _csv_bytes([HEADER, QUOTED], crlf=True))
    _land(_listing(spark, [a, b]), landing, "listing1")
    J.stream_export_ingest(S.listing_stream(spark, landing), sink, ckpt)
    # restart; the next listing repeats b
    _land(_listing(spark, [b, c]), landing, "listing2")
    J.stream_export_ingest(S.listing_stream(spark, landing), sink, ckpt)
    got = sorted((r["source_path"], r["campaign_id"]) for r in spark.read.parquet(sink).collect())
    assert got == [
        ("exports/a.csv", 100),
        ("exports/a.csv", 101),
        ("exports/b.csv.zip", 100),
        ("exports/c.csv", 101),
    ]


def test_streams_read_tables_of_one_file_and_of_several(spark, tmp_path):
    whole, parts = tmp_path / "whole", tmp_path / "parts"
    feed = _feed_parts(spark)
    changes = feed[0].union(feed[1]).union(feed[2])
    listing = _listing(spark, [("in/1.csv", _csv_bytes([HEADER, GOOD])), ("in/2.csv.zip", _zip("2.csv", _csv_bytes([HEADER, GOOD, GOOD])))])
    whole.mkdir()
    for name, table in [("campaign_deliveries", changes), ("export_files", listing)]:
        table.repartition(2).write.parquet(str(parts / f"{name}.parquet"))
        table.coalesce(1).write.parquet(str(tmp_path / name))
        next((tmp_path / name).glob("part-*")).rename(whole / f"{name}.parquet")
    for job, rows in [(streams.stream_delivery_dedup, 8), (streams.stream_deliveries_per_hour, 8), (streams.stream_export_ingest, 3)]:
        one, several = (sorted(map(str, job(spark, str(d)).collect())) for d in (whole, parts))
        assert one == several and len(one) == rows


def test_inferred_load_from_listing(spark):
    files = [
        ("exports/a.csv", _csv_bytes([HEADER, GOOD, QUOTED])),
        ("exports/b.csv.zip", _zip("b.csv", _csv_bytes([HEADER, GOOD], crlf=True))),
    ]
    df = X.read_csv_inferred(_listing(spark, files))
    assert df.columns == X.EXPORT_HEADER_LINE.split(",")
    types = dict(df.dtypes)
    assert types["Campaign_ID"] == "int" and types["ROI"] == "double" and types["Acquisition_Cost"] == "string"
    assert df.count() == 3
    assert sorted(r["Company"] for r in df.collect()) == ["Acme, Inc.", "Acme, Inc.", 'Say "Hi" Ltd']


def test_watermark_drops_records_that_arrive_too_late(spark):
    root = tempfile.mkdtemp(prefix="stream-late-")
    landing, sink, ckpt = (os.path.join(root, x) for x in ("landing", "sink", "ckpt"))
    on_time = deliveries(spark, [
        delivery_row(1, 1, "2023-01-02 10:15:00", "U", 1),
        delivery_row(2, 1, "2023-01-02 10:45:00", "U", 2),
    ])
    later = deliveries(spark, [
        delivery_row(3, 2, "2023-01-02 20:30:00", "U", 3),
        delivery_row(2, 1, "2023-01-02 10:45:00", "U", 2),  # replay
    ])
    too_late = deliveries(spark, [
        delivery_row(4, 3, "2023-01-02 10:30:00", "U", 4),  # 10 hours behind the newest: dropped
        delivery_row(5, 3, "2023-01-03 09:00:00", "D", 5),
    ])
    for i, part in enumerate([on_time, later, too_late]):
        _land(part, landing, f"part{i}")
        J.stream_late_watermark(S.delivery_stream(spark, landing), sink, ckpt, delay="2 hours")
    got = {(r["window_start"], r["op"]): r["deliveries"] for r in spark.read.parquet(sink).collect()}
    assert got[(datetime.datetime(2023, 1, 2, 10), "U")] == 2
    assert got[(datetime.datetime(2023, 1, 2, 20), "U")] == 1
    assert (datetime.datetime(2023, 1, 3, 9), "D") not in got  # its hour is still open


def test_landing_folder_sources(spark):
    from adlens.sources.tables import read_export_folder

    landing = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(landing, "day1"))
    with open(os.path.join(landing, "day1", "a.csv"), "wb") as fh:
        fh.write(_csv_bytes([HEADER, GOOD, QUOTED]))
    with open(os.path.join(landing, "b.csv.zip"), "wb") as fh:
        fh.write(_zip("b.csv", _csv_bytes([HEADER, GOOD])))
    with open(os.path.join(landing, "notes.txt"), "wb") as fh:
        fh.write(b"not an export")
    batch = X.ingest_export_files(read_export_folder(spark, landing))
    assert sorted(r["campaign_id"] for r in batch.collect()) == [100, 100, 101]
    root = tempfile.mkdtemp(prefix="landing-stream-")
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "ckpt")
    J.stream_export_ingest(S.export_file_stream(spark, landing), sink, ckpt)
    streamed = sorted((os.path.basename(r["source_path"]), r["campaign_id"]) for r in spark.read.parquet(sink).collect())
    assert streamed == [("a.csv", 100), ("a.csv", 101), ("b.csv.zip", 100)]


def test_upsert_target_after_an_interrupted_first_write(spark):
    root = tempfile.mkdtemp(prefix="stream-first-write-")
    landing, target, ckpt = (os.path.join(root, x) for x in ("landing", "target", "ckpt"))
    clean = C.clean_campaigns(staging(spark, [staging_row(i) for i in range(1, 40)]))
    J.initialize_target(clean.where("campaign_id < 5"), target, ckpt)
    os.rename(f"{target}_owner", f"{target}_unfinished")  # as if the write had stopped half-way
    part = _feed_parts(spark)[0]
    _land(part, landing, "part1")
    J.stream_campaign_upsert(clean, S.delivery_stream(spark, landing), target, ckpt)
    streamed = sorted(map(tuple, J.current_campaigns(spark, target).collect()))
    assert streamed == sorted(map(tuple, CH.upsert_campaign_deliveries(clean, part).collect()))
    files = [f for _, _, names in os.walk(target) for f in names if f.endswith(".parquet")]
    assert len(files) <= 2 * 4
    changed = spark.read.parquet(target).where("_batch = 0")
    assert sorted(r.campaign_id for r in changed.collect()) == [1, 2, 4]  # the micro-batch wrote no other campaign
    with pytest.raises(ValueError, match="is kept by the stream"):
        J.stream_campaign_upsert(clean, S.delivery_stream(spark, landing), target, ckpt + "2")


def test_watermark_drops_late_records_and_reports_the_last_hours(spark, sf0001):
    found = {(r["window_start"], r["op"]): r["deliveries"] for r in streams.stream_late_watermark(spark, sf0001).collect()}
    every = {(r["window_start"], r["op"]): r["deliveries"] for r in streams.stream_deliveries_per_hour(spark, sf0001).collect()}
    assert max(found) == max(every)
    assert all(n <= every[hour] for hour, n in found.items())
    assert 0 < sum(found.values()) < sum(every.values())


def test_a_byte_that_is_not_utf8_costs_no_other_record(spark):
    # Made-up records, one with a deliberately broken byte.
    good = "7,Acme,Email,All,30 days,Email,0.05,$10.00,2.5,Here,English,1,2,3,Foodies,2021-01-01"
    content = _csv_bytes([HEADER, good]) + good.replace("Acme", "Ac?me").encode().replace(b"?", b"\xff") + b"\n"
    when = datetime.datetime(2023, 1, 1)
    listing = spark.createDataFrame([("a.csv", when, len(content), content)], LISTING_SCHEMA)
    assert [r["company"] for r in X.ingest_export_files(listing).collect()] == ["Acme"]
    rejected = X.rejected_export_records(listing).collect()
    assert [(r["path"], r["line_no"], r["fields"], r["valid"]) for r in rejected] == [("a.csv", 2, 16, False)]


def test_deliveries_of_exports_add_up_and_repeated_paths_do_not(spark):
    first = _listing(spark, [("in/1.csv", _csv_bytes([HEADER, GOOD, QUOTED, SHORT]))])
    both = _listing(spark, [("in/1.csv", _csv_bytes([HEADER, GOOD, QUOTED, SHORT])), ("in/2.csv.zip", _zip("2.csv", _csv_bytes([HEADER, GOOD, SHORT])))])
    for listing, rows in [(first, 2), (both, 3), (both, 3)]:
        assert exports.append_exports(spark, listing).count() == rows
    staged = spark.table(exports.INGESTED_TABLE).where("source_path LIKE 'in/%'").groupBy("source_path").count().collect()
    rejected = spark.table(exports.REJECTED_RECORDS_TABLE).where("path LIKE 'in/%'").groupBy("path").count().collect()
    assert {r[0]: r[1] for r in staged} == {"in/1.csv": 2, "in/2.csv.zip": 1}
    assert {r[0]: r[1] for r in rejected} == {"in/1.csv": 1, "in/2.csv.zip": 1}



def test_a_damaged_archive_is_set_apart(spark):
    # Made-up files; one archive is cut off, another has a changed byte in its contents.
    whole = _zip("a.csv", _csv_bytes([HEADER, GOOD]))
    changed = whole[:60] + bytes([whole[60] ^ 255]) + whole[61:]
    listing = _listing(spark, [("z/cut.csv.zip", whole[:-30]), ("z/changed.csv.zip", changed), ("z/good.csv.zip", whole), ("z/plain.csv", _csv_bytes([HEADER, GOOD]))])
    assert sorted(r["source_path"] for r in X.ingest_export_files(listing).collect()) == ["z/good.csv.zip", "z/plain.csv"]
    rejected = {r["path"]: r["line"] for r in X.rejected_export_records(listing).collect()}
    assert set(rejected) == {"z/cut.csv.zip", "z/changed.csv.zip"} and all("unreadable archive" in line for line in rejected.values())
    assert X.read_csv_inferred(listing).count() == 2
