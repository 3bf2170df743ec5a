"""Raw title dump lines: typed parsing (with or without CSV quoting) and validation.

Every line is parsed and checked on its own, so these jobs are map-only: no shuffle,
and the work grows linearly with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetidy.functions.columns import is_int32_text, parse_int32
from cinetidy.plans.schemas import RAW_SCHEMAS
from cinetidy.session import new_run_dir
from cinetidy.sources.tables import read_raw
from cinetidy.sources.tsv import NULL_TOKEN

BASICS_FIELDS = RAW_SCHEMAS["title_basics"].fieldNames()
INT_FIELDS = {"isAdult", "startYear", "endYear", "runtimeMinutes"}
N_FIELDS = len(BASICS_FIELDS)


def _not_header(lines: DataFrame) -> DataFrame:
    """Line 1 of every file is its header."""
    return lines.where(F.col("line_no") != 1)


def _typed(fields: Column) -> list[Column]:
    """Bind split fields by position: ``\\N`` and empty text are null, integer fields
    must be an optional sign and digits within 32-bit range (else null), missing
    trailing fields are null and extra fields are ignored."""
    out = []
    for i, name in enumerate(BASICS_FIELDS):
        raw = F.get(fields, i)
        text = F.when(~raw.isin(NULL_TOKEN, ""), raw)
        out.append((parse_int32(text) if name in INT_FIELDS else text).alias(name))
    return out


def parse_dump_lines(lines: DataFrame, quoted: bool = True) -> DataFrame:
    """Typed title rows from raw dump lines, keyed by (file, line_no).

    With ``quoted`` a double quote acts as a CSV quote, as Spark's CSV reader treats
    the dump files; without it every tab separates fields, so an unclosed quote
    cannot shift the later columns.
    """
    body = _not_header(lines)
    if quoted:
        schema = ", ".join(f"`{n}` STRING" for n in BASICS_FIELDS)
        parsed = F.from_csv(
            "line", schema, {"sep": "\t", "quote": '"', "mode": "PERMISSIVE",
                             "ignoreLeadingWhiteSpace": "false",
                             "ignoreTrailingWhiteSpace": "false"}
        )
        fields = F.array(*[parsed[n] for n in BASICS_FIELDS])
        # Lines without quotes split exactly at tabs; the CSV parser only decides
        # lines that contain a quote.
        fields = F.when(F.col("line").contains('"'), fields).otherwise(
            F.split("line", "\t", -1)
        )
    else:
        fields = F.split("line", "\t", -1)
    return body.select("file", "line_no", *_typed(fields))


def dump_problems(lines: DataFrame) -> DataFrame:
    """One row per (line, problem): field_count, empty_field, bad_integer, bad_flag,
    open_quote. Header lines are not checked; clean lines give no row."""
    return _not_header(lines).select(
        "file", "line_no", F.explode(line_problems(F.col("line"))).alias("problem")
    )


def split_good_and_bad(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good lines parsed (unquoted) and bad lines with their problems, for quarantine.

    Problems are computed per line, so the split is a pair of row filters with no
    shuffle.
    """
    flagged = _not_header(lines).withColumn("problems", line_problems(F.col("line")))
    good = parse_dump_lines(flagged.where(F.size("problems") == 0).drop("problems"), quoted=False)
    quarantine = flagged.where(F.size("problems") > 0).select("file", "line_no", "line", "problems")
    return good, quarantine


def line_problems(line: Column) -> Column:
    """The list of problems of one line, as an array column (empty when clean)."""
    fields = F.split(line, "\t", -1)
    int_fields = F.slice(fields, 5, 4)
    flag = F.get(fields, 4)
    checks = [
        ("field_count", F.size(fields) != N_FIELDS),
        ("empty_field", F.array_contains(fields, "")),
        ("bad_integer", F.exists(int_fields, lambda x: ~(x.isin(NULL_TOKEN, "") | is_int32_text(x)))),
        ("bad_flag", F.coalesce(is_int32_text(flag) & ~flag.try_cast("int").isin(0, 1), F.lit(False))),
        ("open_quote", line.contains('"')),
    ]
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda p: p.isNotNull()
    )


def parse_basics_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows from the dump lines with CSV quoting on (the dumps' reader default)."""
    return parse_dump_lines(read_raw(spark, data_dir, "basics_lines"), quoted=True)


def parse_basics_dump_unquoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows from the dump lines with quoting off."""
    return parse_dump_lines(read_raw(spark, data_dir, "basics_lines"), quoted=False)


def validate_basics_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write good lines, parsed, to ``good`` and all others, whole, to ``quarantine`` under
    ``out_dir`` (by default a new folder under the shared folder). Returns every problem
    of every quarantined line, one row per (line, problem)."""
    out_dir = out_dir or new_run_dir(spark, "validated-dump")
    good, quarantine = split_good_and_bad(read_raw(spark, data_dir, "basics_lines"))
    good.write.parquet(f"{out_dir}/good")
    quarantine.write.parquet(f"{out_dir}/quarantine")
    kept = spark.read.schema(quarantine.schema).parquet(f"{out_dir}/quarantine")
    return kept.select("file", "line_no", F.explode("problems").alias("problem"))


# ---------------------------------------------------------------- SQL statements

def _int_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST({x} AS INTEGER) END"
    )


def _field_sql(i: int, name: str) -> str:
    raw = f"f[{i + 1}]"
    text = f"CASE WHEN {raw} IN ('\\N', '') THEN NULL ELSE {raw} END"
    if name in INT_FIELDS:
        return f"{_int_sql(text)} AS {name}"
    return f"{text} AS {name}"


PARSE_BASICS_DUMP_UNQUOTED_SQL = (
    "SELECT file, line_no, "
    + ", ".join(_field_sql(i, n) for i, n in enumerate(BASICS_FIELDS))
    + " FROM (SELECT file, line_no, string_split(line, chr(9)) AS f FROM basics_lines"
    " WHERE line_no <> 1)"
)

VALIDATE_BASICS_DUMP_SQL = f"""
WITH l AS (SELECT file, line_no, line, string_split(line, chr(9)) AS f
           FROM basics_lines WHERE line_no <> 1)
SELECT file, line_no, 'field_count' AS problem FROM l WHERE len(f) <> 9
UNION ALL SELECT file, line_no, 'empty_field' FROM l WHERE list_contains(f, '')
UNION ALL SELECT file, line_no, 'bad_integer' FROM l
  WHERE len(list_filter(f[5:8], lambda x: NOT (x IN ('\\N', '') OR
        (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL)))) > 0
UNION ALL SELECT file, line_no, 'bad_flag' FROM l
  WHERE len(f) >= 5 AND regexp_full_match(f[5], '[+-]?[0-9]+')
        AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL AND TRY_CAST(f[5] AS INTEGER) NOT IN (0, 1)
UNION ALL SELECT file, line_no, 'open_quote' FROM l WHERE contains(line, '"')
"""
