"""The release of a cohort file: variant files, density tables, listed contigs and statistics."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from strandline.operators import cohort as C
from strandline.operators import variant_stats as V
from strandline.sources import vcf


STAGES_AT_ONCE = 6


def finished_attempt(spark: SparkSession, stage: str) -> str | None:
    """The folder under ``stage`` that a finished write left, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{stage}/attempt-*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted(f.getPath().getParent().getName() for f in files.globStatus(pattern) or [])
    return f"{stage}/{found[0]}" if found else None


def release_stages(sites: DataFrame, calls: DataFrame, contigs: DataFrame, wanted: DataFrame) -> dict:
    """What each stage of a release writes, as a function of the folder."""
    def table(build):
        return lambda path: build().write.parquet(path)

    return {
        "variant_sets": lambda path: vcf.write_variant_sets(sites, calls, contigs, path),
        "tags": table(lambda: V.release_records(sites, calls)),
        "density": table(lambda: C.snp_density(sites, contigs)),
        "density_track": table(lambda: C.density_track(C.snp_density(sites, contigs), wanted)),
        "listed_contigs": table(lambda: C.load_contigs(contigs, wanted).where("listed")),
        "variant_summary": table(lambda: V.variant_summary(sites, calls)),
        "ts_tv": table(lambda: V.ts_tv(sites)),
        "singleton_stats": table(lambda: V.singleton_stats(sites, calls)),
        "af_spectrum": table(lambda: V.af_spectrum(sites, calls)),
        "qual_spectrum": table(lambda: V.qual_spectrum(sites)),
        "indel_lengths": table(lambda: V.indel_lengths(sites)),
        "substitution_types": table(lambda: V.substitution_types(sites)),
        "site_depth_histogram": table(lambda: V.site_depth_histogram(sites)),
    }


def write_release(sites: DataFrame, calls: DataFrame, contigs: DataFrame, wanted: DataFrame, out: str) -> dict:
    """Write every stage of the release under ``out`` and return the folder of each.

    A stage writes to a new folder of its own, which counts once Spark has marked it finished. A restart
    with the same ``out`` takes finished stages as they are, and writes a stage that stopped half way anew
    beside what it left, so no work is done twice and no rows are doubled.
    """
    spark = sites.sparkSession

    def finish(name: str, write) -> str:
        stage = f"{out.rstrip('/')}/{name}"
        done = finished_attempt(spark, stage)
        if not done:
            done = f"{stage}/attempt-{uuid.uuid4().hex}"
            write(done)
        return done

    # Most stages are small; side by side they fill the cores that one alone leaves idle.
    stages = release_stages(sites, calls, contigs, wanted)
    with ThreadPoolExecutor(STAGES_AT_ONCE) as pool:
        return dict(zip(stages, pool.map(finish, stages, stages.values())))


def release_cohort(sites: DataFrame, calls: DataFrame, contigs: DataFrame, wanted: DataFrame, out: str) -> DataFrame:
    """Write the release under ``out``; its tags, one row per batch, set and record."""
    return sites.sparkSession.read.parquet(write_release(sites, calls, contigs, wanted, out)["tags"])
