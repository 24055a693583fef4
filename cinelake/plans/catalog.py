"""Catalog delta files: parsing raw CSV lines, merging them into Silver movies and
keeping every version of a movie.

Lines are parsed with JVM regular expressions, so parsing runs inside whole-stage
code generation and scales with the number of lines like any other scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import workspace
from cinelake.functions import release_year
from cinelake.operators import positions, required
from cinelake.plans.cleaning import clean_movies
from cinelake.sources import tables
from cinelake.sources.parquet import write_table

HEADER = "movieId,title,genres"
# One CSV field: a quoted field (doubled quotes inside) or an unquoted run without commas.
# Possessive repeats keep the matcher's stack flat however long a field is.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
UNQUOTED = r'[^,"][^,]*+'
FIELD = f"(?:{QUOTED}|{UNQUOTED}|)"
WELL_FORMED = f"^{FIELD}(?:,{FIELD})*+$"
# Each match takes one field and the comma after it (a trailing empty match at the end is harmless).
FIELDS = f"({QUOTED}|{UNQUOTED}|)(?:,|$)"
INTEGER = r"^-?[0-9]+$"


def _field(i: int) -> Column:
    f = F.try_element_at(F.col("_fields"), F.lit(i))
    quoted = f.startswith('"')
    inner = F.when(quoted, F.regexp_replace(F.substring(f, 2, 1 << 30), '"$', "")).otherwise(f)
    text = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(inner)
    return F.when(text != "", text)


def parse_catalog_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw delta lines into (rows, quarantine).

    Skips each file's header on line 1 and blank lines; a trailing carriage
    return is part of the line ending. Fields bind by position to (movie_id,
    title, genres): missing fields are null, extra ones ignored, empty ones
    null, nothing trimmed; a non-integer id is null. A line with an unclosed
    quote, or a closing quote followed by anything but a comma or the end, is
    malformed and goes to the quarantine with its file and line number.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    body = lines.select("file_name", "line_no", text.alias("_line")).where(
        (F.col("_line") != "") & ~((F.col("line_no") == 1) & (F.col("_line") == F.lit(HEADER)))
    )
    checked = body.withColumn("_ok", F.col("_line").rlike(WELL_FORMED))
    quarantine = checked.where(~F.col("_ok")).select(
        "file_name", "line_no", F.col("_line").alias("line"), F.lit("malformed").alias("reason")
    )
    fields = checked.where(F.col("_ok")).withColumn(
        "_fields", F.regexp_extract_all(F.col("_line"), F.lit(FIELDS), 1)
    )
    id_text = _field(1)
    rows = fields.select(
        "file_name",
        "line_no",
        F.when(id_text.rlike(INTEGER), id_text.try_cast("long")).alias("movie_id"),
        _field(2).alias("title"),
        _field(3).alias("genres"),
    )
    return rows, quarantine


def usable_lines(rows: DataFrame) -> DataFrame:
    """Parsed lines that can change the catalog: an id and a non-empty title."""
    return rows.where(required(["movie_id"], ["title"]))


def merge_deltas(movies: DataFrame, rows: DataFrame) -> DataFrame:
    """Silver movies with delta lines applied: the last line per id wins (file name, line).

    It replaces title and genres of a known movie (genres may become null) or
    adds a new one; ``release_year`` is recomputed. Reapplying the same lines
    changes nothing.
    """
    last = usable_lines(rows).groupBy("movie_id").agg(
        F.max(F.struct("file_name", "line_no", "title", "genres")).alias("w")
    ).select("movie_id", F.col("w.title").alias("title"), F.col("w.genres").alias("genres"))
    kept = movies.select("movie_id", "title", "genres").join(last.select("movie_id"), "movie_id", "left_anti")
    return kept.unionByName(last).withColumn("release_year", release_year("title"))


def first_versions(movies: DataFrame) -> DataFrame:
    """Version 1 of every Silver movie, introduced by no delta file."""
    return movies.select(
        "movie_id",
        F.lit(1).alias("version"),
        "title",
        "genres",
        F.lit(None).cast("string").alias("valid_from_file"),
    )


def new_versions(history: DataFrame, rows: DataFrame) -> DataFrame:
    """Versions appended by delta lines, numbered after each movie's latest version.

    Every usable line makes a version, in (file name, line) order, even when
    its values repeat the previous version.
    """
    latest = history.groupBy("movie_id").agg(F.max("version").alias("_base"))
    order = [F.col("file_name").asc(), F.col("line_no").asc()]
    lines = positions(usable_lines(rows), order, ["movie_id"], "_seq")
    numbered = lines.join(latest, "movie_id", "left")
    return numbered.select(
        "movie_id",
        (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_seq")).cast("int").alias("version"),
        "title",
        "genres",
        F.col("file_name").alias("valid_from_file"),
    )


def with_current_flag(history: DataFrame) -> DataFrame:
    """Mark each movie's latest version; earlier versions are never rewritten."""
    latest = history.groupBy("movie_id").agg(F.max("version").alias("_last"))
    return history.join(latest, "movie_id").select(
        "movie_id", "version", "title", "genres", "valid_from_file",
        (F.col("version") == F.col("_last")).alias("is_current"),
    )


def delta_file_audit(lines: DataFrame, movies: DataFrame) -> DataFrame:
    """Per delta file: lines, skipped (header or blank), malformed, parsed and usable lines,
    and the distinct usable ids that are new to the catalog or already known."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    skipped = (text == "") | ((F.col("line_no") == 1) & (text == F.lit(HEADER)))
    per_line = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(skipped).cast("long").alias("skipped")
    )
    rows, bad = parse_catalog_lines(lines)
    malformed = bad.groupBy("file_name").agg(F.count(F.lit(1)).alias("malformed"))
    parsed = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("parsed"), F.count_if(required(["movie_id"], ["title"])).cast("long").alias("usable")
    )
    ids = usable_lines(rows).select("file_name", "movie_id").distinct()
    known = movies.select("movie_id", F.lit(True).alias("_known"))
    tagged = ids.join(known, "movie_id", "left").groupBy("file_name").agg(
        F.count_if(F.col("_known").isNull()).cast("long").alias("new_ids"),
        F.count_if(F.col("_known").isNotNull()).cast("long").alias("known_ids"),
    )
    zero = F.lit(0).cast("long")
    out = per_line.join(malformed, "file_name", "left").join(parsed, "file_name", "left").join(tagged, "file_name", "left")
    return out.select(
        "file_name",
        "lines",
        "skipped",
        F.coalesce("malformed", zero).alias("malformed"),
        F.coalesce("parsed", zero).alias("parsed"),
        F.coalesce("usable", zero).alias("usable"),
        F.coalesce("new_ids", zero).alias("new_ids"),
        F.coalesce("known_ids", zero).alias("known_ids"),
    )


# --- jobs over a folder of raw tables -------------------------------------------------


def catalog_csv_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed delta lines; malformed lines written to a quarantine table."""
    rows, bad = parse_catalog_lines(tables.catalog_lines(spark, tables_dir))
    write_table(bad, workspace.fresh_dir(spark, "catalog") + "/quarantine")
    return rows


def merge_catalog_deltas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver movies with all delta files applied, written and read back."""
    root = workspace.fresh_dir(spark, "catalog")
    rows, bad = parse_catalog_lines(tables.catalog_lines(spark, tables_dir))
    quarantine = bad.unionByName(
        rows.where(~required(["movie_id"], ["title"])).select(
            "file_name", "line_no", F.lit(None).cast("string").alias("line"), F.lit("invalid").alias("reason")
        )
    )
    write_table(quarantine, root + "/quarantine")
    write_table(clean_movies(tables.movies(spark, tables_dir)), root + "/silver_movies")
    silver = spark.read.parquet(root + "/silver_movies")
    write_table(merge_deltas(silver, rows), root + "/silver_movies_merged")
    return spark.read.parquet(root + "/silver_movies_merged")


def movie_catalog_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each movie: the catalog as version 1, then one per delta line."""
    root = workspace.fresh_dir(spark, "catalog")
    path = root + "/movie_history"
    write_table(first_versions(clean_movies(tables.movies(spark, tables_dir))), path)
    rows, _ = parse_catalog_lines(tables.catalog_lines(spark, tables_dir))
    appended = new_versions(spark.read.parquet(path), rows)
    appended.write.mode("append").parquet(path)
    return with_current_flag(spark.read.parquet(path))


# --- expected-result SQL (DuckDB dialect) ----------------------------------------------------

CATALOG_CSV_PARSE_SQL = """
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM catalog_csv
), body AS (
  SELECT * FROM l WHERE line <> '' AND NOT (line_no = 1 AND line = 'movieId,title,genres')
), ok AS (
  SELECT * FROM body
  WHERE regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^,"][^,]*|))*')
), f AS (
  SELECT file_name, line_no,
         regexp_extract_all(line, '("(?:[^"]|"")*"|[^,"][^,]*|)(?:,|$)', 1) AS fs
  FROM ok
), u AS (
  SELECT file_name, line_no,
         list_transform(fs, lambda x: CASE WHEN starts_with(x, '"')
                                      THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS vs
  FROM f
)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(vs[1], '-?[0-9]+') THEN TRY_CAST(vs[1] AS BIGINT) END AS movie_id,
       NULLIF(vs[2], '') AS title, NULLIF(vs[3], '') AS genres
FROM u
"""


def catalog_delta_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line accounting of every catalog delta file against the clean catalog."""
    return delta_file_audit(tables.catalog_lines(spark, tables_dir), clean_movies(tables.movies(spark, tables_dir)))


CATALOG_DELTA_AUDIT_SQL = f"""
WITH parsed AS ({CATALOG_CSV_PARSE_SQL}),
clean AS (
  SELECT movie_id FROM movies WHERE movie_id IS NOT NULL AND title IS NOT NULL AND title <> '' GROUP BY movie_id
),
l AS (
  SELECT file_name, count(*) AS lines,
         count(*) FILTER (WHERE regexp_replace(line, '\\r$', '') = ''
                          OR (line_no = 1 AND regexp_replace(line, '\\r$', '') = 'movieId,title,genres')) AS skipped
  FROM catalog_csv GROUP BY file_name
),
p AS (
  SELECT file_name, count(*) AS parsed,
         count(*) FILTER (WHERE movie_id IS NOT NULL AND title IS NOT NULL AND title <> '') AS usable
  FROM parsed GROUP BY file_name
),
ids AS (
  SELECT DISTINCT file_name, movie_id FROM parsed WHERE movie_id IS NOT NULL AND title IS NOT NULL AND title <> ''
),
k AS (
  SELECT file_name, count(*) FILTER (WHERE c.movie_id IS NULL) AS new_ids,
         count(*) FILTER (WHERE c.movie_id IS NOT NULL) AS known_ids
  FROM ids LEFT JOIN clean c USING (movie_id) GROUP BY file_name
)
SELECT l.file_name, l.lines, l.skipped, l.lines - l.skipped - coalesce(p.parsed, 0) AS malformed,
       coalesce(p.parsed, 0) AS parsed, coalesce(p.usable, 0) AS usable,
       coalesce(k.new_ids, 0) AS new_ids, coalesce(k.known_ids, 0) AS known_ids
FROM l LEFT JOIN p USING (file_name) LEFT JOIN k USING (file_name)
"""

MERGE_CATALOG_DELTAS_SQL = f"""
WITH parsed AS ({CATALOG_CSV_PARSE_SQL}),
clean AS (
  SELECT movie_id, title, genres FROM movies
  WHERE movie_id IS NOT NULL AND title IS NOT NULL AND title <> ''
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title ASC, genres ASC NULLS LAST) = 1
),
last AS (
  SELECT movie_id, title, genres FROM parsed
  WHERE movie_id IS NOT NULL AND title IS NOT NULL AND title <> ''
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) = 1
),
merged AS (
  SELECT * FROM clean WHERE movie_id NOT IN (SELECT movie_id FROM last)
  UNION ALL SELECT * FROM last
)
SELECT movie_id, title, genres,
       TRY_CAST(NULLIF(regexp_extract(title, '\\(([0-9]{{4}})\\)', 1), '') AS INTEGER) AS release_year
FROM merged
"""

MOVIE_CATALOG_HISTORY_SQL = f"""
WITH parsed AS ({CATALOG_CSV_PARSE_SQL}),
clean AS (
  SELECT movie_id, title, genres FROM movies
  WHERE movie_id IS NOT NULL AND title IS NOT NULL AND title <> ''
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title ASC, genres ASC NULLS LAST) = 1
),
versions AS (
  SELECT movie_id, 0 AS f, 0 AS l, '' AS file_name, title, genres, NULL AS valid_from_file FROM clean
  UNION ALL
  SELECT movie_id, 1, line_no, file_name, title, genres, file_name FROM parsed
  WHERE movie_id IS NOT NULL AND title IS NOT NULL AND title <> ''
),
numbered AS (
  SELECT movie_id,
         CAST(row_number() OVER (PARTITION BY movie_id ORDER BY f, file_name, l) AS INTEGER) AS version,
         title, genres, valid_from_file,
         count(*) OVER (PARTITION BY movie_id) AS n
  FROM versions
)
SELECT movie_id, version, title, genres, valid_from_file, version = n AS is_current FROM numbered
"""
