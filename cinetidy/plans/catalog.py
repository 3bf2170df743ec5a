"""Building the cleaned catalogue: clean all seven tables, save each as a TSV folder,
and reuse complete saved copies on later runs.

Each table lives in its own folder of versions. A version counts only once Spark
has marked it complete, so a run stopped mid-write leaves an incomplete version that
later runs ignore and rebuild beside; complete versions are never touched.

The raw tables come as Parquet or as the published tab-separated dump files.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetidy.plans.cleaning import CLEANERS
from cinetidy.plans.schemas import CATALOG_TABLES, CLEAN_SCHEMAS, RAW_SCHEMAS
from cinetidy.session import new_run_dir
from cinetidy.sources import storage
from cinetidy.sources.tables import read_raw, require_paths, require_tables, table_path
from cinetidy.sources.tsv import load_or_build, read_tsv

# Names under which the dump files are published: title.akas.tsv holds title_akas.
DUMP_FILES = {name: f"{name.replace('_', '.')}.tsv" for name in CATALOG_TABLES}


@dataclass
class CatalogTable:
    name: str
    raw: DataFrame
    clean: DataFrame
    reused: bool


def table_dir(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def _clean_and_save(
    spark: SparkSession, raws: Mapping[str, DataFrame], out_dir: str, changed: Mapping[str, int] | None = None
) -> dict[str, CatalogTable]:
    """Every raw table with its cleaned copy, read back with the cleaned schema."""
    tables = {}
    for name, raw in raws.items():
        clean, reused = load_or_build(
            spark,
            table_dir(out_dir, name),
            CLEAN_SCHEMAS[name],
            lambda r=raw, n=name: CLEANERS[n](r),
            (changed or {}).get(name, 0),
        )
        tables[name] = CatalogTable(name, raw, clean, reused)
    return tables


def load_catalog(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, CatalogTable]:
    """Load or build all seven cleaned tables.

    Every input is checked before anything is written, so a missing table fails the
    run with nothing half-built.
    """
    require_tables(spark, data_dir, CATALOG_TABLES)
    return _clean_and_save(spark, {name: read_raw(spark, data_dir, name) for name in CATALOG_TABLES}, out_dir)


def load_catalog_from_dumps(spark: SparkSession, dump_dir: str, out_dir: str) -> dict[str, CatalogTable]:
    """As ``load_catalog``, from the seven published dump files (or folders of parts).

    Fields bind by position and nothing in them is quoted or escaped, so double quotes
    and backslashes are ordinary characters; an empty field or ``\\N`` is null.
    """
    paths = {name: f"{dump_dir.rstrip('/')}/{file}" for name, file in DUMP_FILES.items()}
    require_paths(spark, paths.values())
    raws = {name: read_tsv(spark, path, RAW_SCHEMAS[name], quote="") for name, path in paths.items()}
    return _clean_and_save(spark, raws, out_dir)


def refresh_catalog_to(
    spark: SparkSession, data_dir: str, out_dir: str, replaced: Mapping[str, str] | None = None
) -> DataFrame:
    """Rebuild the saved tables whose raw table changed after their copy was begun.

    ``replaced`` names raw tables that lie elsewhere than in ``data_dir``. A change is
    seen by the files' modification times. Returns table_name, rebuilt, rows_out.
    """
    paths = {name: table_path(data_dir, name) for name in CATALOG_TABLES} | dict(replaced or {})
    require_paths(spark, paths.values())
    raws = {name: spark.read.schema(RAW_SCHEMAS[name]).parquet(path) for name, path in paths.items()}
    changed = {name: storage.changed_ms(spark, path) for name, path in paths.items()}
    report = catalog_report(_clean_and_save(spark, raws, out_dir, changed))
    return report.select("table_name", (~F.col("reused")).alias("rebuilt"), "rows_out")


def _in_out_counts(t: CatalogTable) -> DataFrame:
    """rows_in and rows_out of one table from one aggregate over both scans."""
    one, zero = F.lit(1), F.lit(0)
    tagged = t.raw.select(one.alias("_in"), zero.alias("_out")).unionByName(
        t.clean.select(zero.alias("_in"), one.alias("_out"))
    )
    return tagged.agg(
        F.count_if(F.col("_in") == 1).alias("rows_in"), F.count_if(F.col("_out") == 1).alias("rows_out")
    ).select(F.lit(t.name).alias("table_name"), F.lit(t.reused).alias("reused"), "rows_in", "rows_out")


def catalog_report(tables: dict[str, CatalogTable]) -> DataFrame:
    """table_name, reused, rows_in, rows_out for every catalogue table."""
    frames = [_in_out_counts(t) for t in tables.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_catalog_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    return catalog_report(load_catalog(spark, data_dir, out_dir)).select(
        "table_name", "rows_in", "rows_out"
    )


def build_catalog_from_dumps_to(spark: SparkSession, dump_dir: str, out_dir: str) -> DataFrame:
    """Build the catalogue from dump files; each file's lines in and cleaned rows out."""
    report = catalog_report(load_catalog_from_dumps(spark, dump_dir, out_dir))
    files = F.create_map(*(F.lit(x) for pair in DUMP_FILES.items() for x in pair))
    return report.select(files[F.col("table_name")].alias("file_name"), "table_name", "rows_in", "rows_out")


def resume_catalog_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the build again over an existing output folder and report what was reused."""
    report = catalog_report(load_catalog(spark, data_dir, out_dir))
    return report.select("table_name", "reused", F.col("rows_out"))


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and save the seven tables into a new output folder; rows in and out."""
    return build_catalog_to(spark, data_dir, new_run_dir(spark, "catalog"))


def parquet_dir(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/parquet/{name}"


def read_parquet_copy(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A cleaned table from its newest complete Parquet copy."""
    saved = storage.latest_complete_version(spark, parquet_dir(out_dir, name))
    if saved is None:
        raise FileNotFoundError(f"no complete Parquet copy of {name} under {out_dir}")
    return spark.read.schema(CLEAN_SCHEMAS[name]).parquet(saved)


def save_parquet_copies(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Clean every table once into a Parquet copy, and write its TSV copy from that.
    Complete copies are kept as they are."""
    require_tables(spark, data_dir, CATALOG_TABLES)
    for name in CATALOG_TABLES:
        if storage.latest_complete_version(spark, parquet_dir(out_dir, name)) is None:
            clean = CLEANERS[name](read_raw(spark, data_dir, name))
            clean.write.parquet(storage.new_version_path(parquet_dir(out_dir, name)))
        load_or_build(
            spark, table_dir(out_dir, name), CLEAN_SCHEMAS[name], lambda n=name: read_parquet_copy(spark, out_dir, n)
        )


def _column_facts(clean: DataFrame, name: str) -> DataFrame:
    """One row per column with its type and counts, from one pass over the table."""
    counts = clean.agg(
        F.count(F.lit(1)).alias("n_rows"), F.array(*(F.count(c) for c in clean.columns)).alias("filled")
    )
    facts = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.lit(kind).alias("column_type"),
                 "n_rows", F.col("filled")[i].alias("n_non_null"))
        for i, (c, kind) in enumerate(clean.dtypes)
    ]
    return counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*facts)))


def cleaned_catalog_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the cleaned catalogue as Parquet and TSV; describe each column of the Parquet copies."""
    out_dir = out_dir or new_run_dir(spark, "catalog")
    save_parquet_copies(spark, data_dir, out_dir)
    facts = [_column_facts(read_parquet_copy(spark, out_dir, name), name) for name in CATALOG_TABLES]
    return reduce(DataFrame.unionByName, facts)
