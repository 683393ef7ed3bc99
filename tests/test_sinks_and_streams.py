"""Sinks and streaming jobs: reports against SQL, round trips and restarts."""

import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
from strandline.plans import sinks_sql as Q
from strandline.sources.tables import SCHEMAS
from strandline.streaming import jobs as S
from tests.compare import assert_same


def fresh():
    return tempfile.mkdtemp(prefix="strandline-test-")


def unused():
    """A path in a new folder that nothing exists at yet."""
    return os.path.join(fresh(), "out")


def test_streaming_read_qc_matches_batch(spark, odd):
    assert_same(S.streaming_read_qc(spark, odd, fresh()), Q.STREAMING_READ_QC, odd)


def _split_table(src_root, table, folder, parts):
    t = pq.read_table(os.path.join(src_root, f"{table}.parquet"))
    step = -(-t.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"{table}_{i}.parquet")
        pq.write_table(t.slice(i * step, step), name)
        names.append(name)
    return names


def test_streaming_read_qc_survives_restart(spark, odd):
    staging, landing, ckpt = fresh(), fresh(), fresh()
    files = _split_table(odd, "fastq_reads", staging, 3)
    os.link(files[0], os.path.join(landing, os.path.basename(files[0])))
    S.streaming_read_qc(spark, landing, ckpt, files_per_trigger=1)
    for f in files[1:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    # A re-delivered file: the same rows again under a new name.
    os.link(files[0], os.path.join(landing, "fastq_reads_resent.parquet"))
    again = S.streaming_read_qc(spark, landing, ckpt, files_per_trigger=1)
    assert_same(again, Q.STREAMING_READ_QC, odd)


def test_late_submission_report(spark, odd):
    assert_same(S.late_submission_report(spark, odd, fresh()), Q.LATE_SUBMISSION_REPORT, odd)


def test_gvcf_store_survives_restart(spark, odd):
    staging, landing, store = fresh(), fresh(), fresh()
    files = _split_table(odd, "gvcf_records", staging, 3)
    os.link(files[0], os.path.join(landing, os.path.basename(files[0])))
    S.incremental_gvcf_store(spark, landing, store, files_per_trigger=1)
    for f in files[1:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    os.link(files[1], os.path.join(landing, "gvcf_records_resent.parquet"))
    final = S.incremental_gvcf_store(spark, landing, store, files_per_trigger=1)
    assert_same(final, Q.INCREMENTAL_GVCF_STORE, odd)


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    # All rows are made up for this test.
    day = lambda d: datetime(2026, 1, d)
    rows = {
        "sample_manifest": [{"entry_id": 1, "submitted_at": day(5)}, {"entry_id": 2, "submitted_at": day(1)},
                            {"entry_id": 3, "submitted_at": day(4)}],
        "fastq_reads": [{"mate": 1, "read_idx": i, "name": f"r{i}", "seq": "ACGN", "qual": "IIII"} for i in range(3)],
        "gvcf_records": [{"contig": "chr1", "pos": p, "ref": "A"} for p in (10, 20)],
    }
    for table, some in rows.items():
        schema = SCHEMAS[table]
        full = [tuple(({"batch": "B", "sample": "S"} | row).get(name) for name in schema.fieldNames()) for row in some]
        spark.createDataFrame(full, schema).repartition(2).write.parquet(f"{tmp_path}/{table}.parquet")
    root = str(tmp_path)
    late = {(r.day.day, r.on_time, r.late) for r in S.late_submission_report(spark, root, fresh()).collect()}
    assert late == {(5, 1, 0), (1, 0, 1), (4, 1, 0)}
    counters = S.streaming_read_qc(spark, root, fresh()).select("reads", "bases", "q30_bases", "n_bases").collect()
    assert [tuple(r) for r in counters] == [(3, 12, 12, 3)]
    assert {r.pos for r in S.incremental_gvcf_store(spark, root, fresh()).collect()} == {10, 20}
