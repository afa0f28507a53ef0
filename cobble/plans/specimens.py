"""Flower measurements: SQL over the Parquet file, derived columns, statistics and filters.

Every job reads the specimen table (copies kept unless stated) and returns a
DataFrame; the jobs that persist their result have a ``write_*`` companion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (category_code, hash_split, is_number, norm2, normalized_label, product,
                                 ratio)
from ..operators.grid import scatter_grid
from ..operators.ranking import dense_index, top_k
from ..operators.stats import describe, extremes_of_columns, sigma_band, with_stats
from ..tables import read_table, table_path

MEASURES = ["m1", "m2", "n1", "n2"]
SPECIMEN_COLUMNS = ["specimen_id", *MEASURES, "shape", "collected_at"]


def specimens(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "specimens")


# --- SQL over the file -------------------------------------------------------

SPECIMEN_FILTER_TEMPLATE = """
SELECT {id_col}m1, m2, n1, n2, shape, CAST(m1 AS DOUBLE) * CAST(n1 AS DOUBLE) AS mn1
FROM parquet.`{path}`
WHERE m1 < 5 AND m2 > 3
{limit}
"""


def specimen_sql_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Specimens with m1 < 5 and m2 > 3 (strict) and ``mn1 = m1 * n1``, queried by path with SQL.

    The comparison with literals is pushed into the Parquet scan.  NULL fails
    both tests; NaN counts as larger than every number.
    """
    sql = SPECIMEN_FILTER_TEMPLATE.format(id_col="specimen_id, ", path=table_path(base_dir, "specimens"), limit="")
    return spark.sql(sql)


SPECIMEN_SQL_FILTER_SQL = """
SELECT specimen_id, m1, m2, n1, n2, shape, m1 * n1 AS mn1 FROM specimens
WHERE m1 < 5 AND (m2 > 3 OR (CAST(m2 AS VARCHAR) IN ('nan', '-nan'))) AND NOT (CAST(m1 AS VARCHAR) IN ('nan', '-nan'))
"""


def specimen_sql_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the SQL filter, without the id; a quick look, not a report."""
    sql = SPECIMEN_FILTER_TEMPLATE.format(id_col="", path=table_path(base_dir, "specimens"), limit=f"LIMIT {int(n)}")
    return spark.sql(sql)


# --- Derived columns -----------------------------------------------------------

def specimen_ratio_filter(spark: SparkSession, base_dir: str, threshold: float = 20.0) -> DataFrame:
    """Rows whose ratio ``m2 / n2`` exceeds ``threshold``; zero, NULL or NaN divisors give no ratio."""
    df = specimens(spark, base_dir).select("specimen_id", "m2", "n2", ratio("m2", "n2").alias("mn2"))
    return df.where(is_number("mn2") & (F.col("mn2") > threshold))


SPECIMEN_RATIO_FILTER_SQL = """
SELECT specimen_id, m2, n2, mn2 FROM (
  SELECT specimen_id, m2, n2,
         CASE WHEN m2 IS NULL OR n2 IS NULL OR (CAST(n2 AS VARCHAR) IN ('nan', '-nan')) OR n2 = 0 THEN NULL ELSE m2 / n2 END AS mn2
  FROM specimens) t
WHERE mn2 > 20 AND NOT (CAST(mn2 AS VARCHAR) IN ('nan', '-nan'))
"""


def specimen_label_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """All specimen columns plus a fixed integer class code of the normalized species."""
    return specimens(spark, base_dir).select(*SPECIMEN_COLUMNS, category_code("shape").alias("label"))


def write_specimen_label_codes(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the coded table as Parquet, replacing earlier output."""
    specimen_label_codes(spark, base_dir).write.mode("overwrite").parquet(out_path)


SPECIMEN_LABEL_CODES_SQL = """
SELECT specimen_id, m1, m2, n1, n2, shape, timezone('UTC', collected_at) AS collected_at,
       CAST(CASE lower(trim(shape)) WHEN 'lirio-rubra' THEN 1 WHEN 'lirio-lutea' THEN 2 ELSE 0 END AS INTEGER) AS label
FROM specimens
"""


def norms(df: DataFrame) -> DataFrame:
    """Append ``m = |(m1, m2)|`` and ``n = |(n1, n2)|`` (distances from the origin)."""
    return df.withColumns({"m": norm2("m1", "m2"), "n": norm2("n1", "n2")})


def specimen_norm_sigma_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose two norms both lie strictly within one population sigma of their means."""
    df = norms(specimens(spark, base_dir))
    return sigma_band(df, ["m", "n"]).select("specimen_id", *MEASURES, "shape", "m", "n")


def write_specimen_norm_sigma_band(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the kept rows as Parquet, replacing earlier output."""
    specimen_norm_sigma_band(spark, base_dir).write.mode("overwrite").parquet(out_path)


SPECIMEN_NORM_SIGMA_BAND_SQL = """
WITH d AS (SELECT specimen_id, m1, m2, n1, n2, shape, sqrt(m1*m1 + m2*m2) AS m, sqrt(n1*n1 + n2*n2) AS n FROM specimens),
ok AS (SELECT * FROM d WHERE m IS NOT NULL AND n IS NOT NULL AND NOT (CAST(m AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(n AS VARCHAR) IN ('nan', '-nan'))),
st AS (SELECT avg(m) am, stddev_pop(m) sm, avg(n) an, stddev_pop(n) sn FROM ok)
SELECT specimen_id, m1, m2, n1, n2, shape, m, n FROM ok, st
WHERE m > am - sm AND m < am + sm AND n > an - sn AND n < an + sn
"""


def specimen_sigma_band_by_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-sigma norm filter with means and deviations taken within each normalized species."""
    df = norms(specimens(spark, base_dir)).withColumn("label", normalized_label("shape")).where(F.col("label").isNotNull())
    return sigma_band(df, ["m", "n"], by=["label"], few_groups=True).select("specimen_id", "label", "m", "n")


SPECIMEN_SIGMA_BAND_BY_SHAPE_SQL = """
WITH d AS (SELECT specimen_id, lower(trim(shape)) AS label, sqrt(m1*m1 + m2*m2) AS m, sqrt(n1*n1 + n2*n2) AS n
           FROM specimens WHERE shape IS NOT NULL),
ok AS (SELECT * FROM d WHERE m IS NOT NULL AND n IS NOT NULL AND NOT (CAST(m AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(n AS VARCHAR) IN ('nan', '-nan'))),
st AS (SELECT *, avg(m) OVER w am, stddev_pop(m) OVER w sm, avg(n) OVER w an, stddev_pop(n) OVER w sn
       FROM ok WINDOW w AS (PARTITION BY label))
SELECT specimen_id, label, m, n FROM st
WHERE m > am - sm AND m < am + sm AND n > an - sn AND n < an + sn
"""


def specimen_product_ranks(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` largest products ``m1*n1`` above their mean ('top') and the ``k`` nearest above it ('nearest')."""
    df = specimens(spark, base_dir).select(
        "specimen_id", product("m1", "n1").alias("mn1"), ratio("m2", "n2").alias("mn2"))
    usable = df.where(is_number("mn1"))
    above = with_stats(usable, [F.avg("mn1").alias("_mean")]).where(F.col("mn1") > F.col("_mean")).drop("_mean")
    top = top_k(above, [F.col("mn1").desc(), F.col("specimen_id").asc()], k)
    nearest = top_k(above, [F.col("mn1").asc(), F.col("specimen_id").asc()], k)
    cols = [F.col("rank").cast("int").alias("rank"), "specimen_id", "mn1", "mn2"]
    return top.select(F.lit("top").alias("list_name"), *cols).unionByName(
        nearest.select(F.lit("nearest").alias("list_name"), *cols))


SPECIMEN_PRODUCT_RANKS_SQL = """
WITH d AS (SELECT specimen_id, m1 * n1 AS mn1,
                  CASE WHEN m2 IS NULL OR n2 IS NULL OR (CAST(n2 AS VARCHAR) IN ('nan', '-nan')) OR n2 = 0 THEN NULL ELSE m2 / n2 END AS mn2
           FROM specimens),
ok AS (SELECT * FROM d WHERE mn1 IS NOT NULL AND NOT (CAST(mn1 AS VARCHAR) IN ('nan', '-nan'))),
a AS (SELECT * FROM ok WHERE mn1 > (SELECT avg(mn1) FROM ok))
SELECT list_name, CAST(rank AS INTEGER) AS rank, specimen_id, mn1, mn2 FROM (
  SELECT 'top' AS list_name, row_number() OVER (ORDER BY mn1 DESC, specimen_id) AS rank, specimen_id, mn1, mn2 FROM a
  UNION ALL
  SELECT 'nearest', row_number() OVER (ORDER BY mn1 ASC, specimen_id), specimen_id, mn1, mn2 FROM a) t
WHERE rank <= 3
"""


def specimen_rows_at_extreme(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row at the maximum or minimum of each measure, ties and copies kept."""
    return extremes_of_columns(specimens(spark, base_dir), "specimen_id", MEASURES)


SPECIMEN_ROWS_AT_EXTREME_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, kind, specimen_id, {c} AS value FROM (
  SELECT specimen_id, {c}, CASE WHEN {c} = (SELECT max({c}) FROM specimens WHERE NOT (CAST({c} AS VARCHAR) IN ('nan', '-nan'))) THEN 'max' END AS kind
  FROM specimens WHERE NOT (CAST({c} AS VARCHAR) IN ('nan', '-nan'))
  UNION ALL
  SELECT specimen_id, {c}, CASE WHEN {c} = (SELECT min({c}) FROM specimens WHERE NOT (CAST({c} AS VARCHAR) IN ('nan', '-nan'))) THEN 'min' END
  FROM specimens WHERE NOT (CAST({c} AS VARCHAR) IN ('nan', '-nan'))) t WHERE kind IS NOT NULL""" for c in MEASURES)


def specimen_scatter_grid(spark: SparkSession, base_dir: str, size: int = 20) -> DataFrame:
    """Counts of specimens on a ``size`` by ``size`` grid of m1 and n1."""
    return scatter_grid(specimens(spark, base_dir), "m1", "n1", size, count_col="n")


SPECIMEN_SCATTER_GRID_SQL = """
WITH ok AS (SELECT m1, n1 FROM specimens WHERE m1 IS NOT NULL AND n1 IS NOT NULL AND NOT (CAST(m1 AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(n1 AS VARCHAR) IN ('nan', '-nan'))),
r AS (SELECT min(m1) xlo, max(m1) xhi, min(n1) ylo, max(n1) yhi FROM ok),
b AS (SELECT CASE WHEN xhi = xlo THEN 1 ELSE least(CAST(floor(((m1 - xlo) / (xhi - xlo)) * 20) AS BIGINT) + 1, 20) END AS bx,
             CASE WHEN yhi = ylo THEN 1 ELSE least(CAST(floor(((n1 - ylo) / (yhi - ylo)) * 20) AS BIGINT) + 1, 20) END AS "by"
      FROM ok, r)
SELECT CAST(bx AS INTEGER) AS bx, CAST("by" AS INTEGER) AS "by", count(*) AS n FROM b GROUP BY 1, 2
"""


# --- Statistics ----------------------------------------------------------------

def describe_specimens(spark: SparkSession, base_dir: str) -> DataFrame:
    """n, mean, sample stddev, min and max of each measure, and n, min and max text of shape, in one pass."""
    return describe(specimens(spark, base_dir), MEASURES, text=["shape"])


def _describe_sql(c: str, group: str = "") -> str:
    sel = f"{group}, " if group else ""
    grp = f" GROUP BY {group}" if group else ""
    return f"""SELECT {sel}'{c}' AS column_name, count({c}) AS n,
       CASE WHEN bool_or((CAST({c} AS VARCHAR) IN ('nan', '-nan'))) THEN 'NaN'::DOUBLE ELSE avg({c}) END AS mean,
       CASE WHEN bool_or((CAST({c} AS VARCHAR) IN ('nan', '-nan'))) AND count({c}) >= 2 THEN 'NaN'::DOUBLE ELSE stddev_samp({c}) END AS stddev,
       min({c}) AS min, max({c}) AS max{'' if group else ', NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text'}
FROM specimens{grp}"""


DESCRIBE_SPECIMENS_SQL = "\nUNION ALL\n".join([_describe_sql(c) for c in MEASURES] + [
    """SELECT 'shape', count(shape), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       min(shape COLLATE "C"), max(shape COLLATE "C") FROM specimens"""])


def describe_specimens_by_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-measure description within each raw shape value (NULL shape is one group)."""
    return describe(specimens(spark, base_dir), MEASURES, by=["shape"])


DESCRIBE_SPECIMENS_BY_SHAPE_SQL = "\nUNION ALL\n".join(_describe_sql(c, "shape") for c in MEASURES)


def shape_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw shape value (NULL included) with its row count."""
    return specimens(spark, base_dir).groupBy("shape").agg(F.count("*").alias("n"))


SHAPE_COUNTS_SQL = "SELECT shape, count(*) AS n FROM specimens GROUP BY shape"


def shape_label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw non-NULL shapes indexed 0, 1, ... by descending count, ties by code-point order.

    This is the order a frequency-sorted label indexer gives; it is computed
    with a distributed dense index instead of collecting the labels.
    """
    counts = specimens(spark, base_dir).where(F.col("shape").isNotNull()).groupBy("shape").agg(F.count("*").alias("n"))
    indexed = dense_index(counts, [F.col("n").desc(), F.col("shape").asc()], "label_index")
    return indexed.select("shape", "n", F.col("label_index").cast("double"))


SHAPE_LABEL_INDEX_SQL = """
SELECT shape, n, CAST(row_number() OVER (ORDER BY n DESC, shape COLLATE "C") - 1 AS DOUBLE) AS label_index
FROM (SELECT shape, count(*) AS n FROM specimens WHERE shape IS NOT NULL GROUP BY shape) t
"""


def dedupe_specimens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct specimen row (NULL equals NULL, NaN equals NaN) with its number of copies."""
    return specimens(spark, base_dir).groupBy(*SPECIMEN_COLUMNS).agg(F.count("*").alias("n_copies"))


def write_dedupe_specimens(spark: SparkSession, base_dir: str, out_path: str) -> None:
    dedupe_specimens(spark, base_dir).write.mode("overwrite").parquet(out_path)


DEDUPE_SPECIMENS_SQL = """
SELECT specimen_id, m1, m2, n1, n2, shape, timezone('UTC', collected_at) AS collected_at, count(*) AS n_copies
FROM specimens GROUP BY ALL
"""


def approx_specimen_quartiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each measure (NULL and NaN left out) with the exact count used."""
    long = specimens(spark, base_dir).unpivot([], MEASURES, "column_name", "value").where(is_number("value"))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (long.groupBy("column_name").agg(F.count("*").alias("n"), q.alias("_q"))
            .select("column_name", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


# --- Model inputs --------------------------------------------------------------

def usable_measures() -> F.Column:
    cond = F.lit(True)
    for c in MEASURES:
        cond = cond & is_number(c)
    return cond


def specimen_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """``[m1, m2, n1, n2]`` per usable specimen (no NULL or NaN measure), unscaled, copies kept."""
    return specimens(spark, base_dir).where(usable_measures()).select(
        "specimen_id", "shape", F.array(*[F.col(c) for c in MEASURES]).alias("features"))


def count_skipped_feature_rows(spark: SparkSession, base_dir: str) -> int:
    """Number of specimen rows left out of the feature vectors."""
    return specimens(spark, base_dir).where(~usable_measures()).count()


def write_feature_vectors(spark: SparkSession, base_dir: str, out_path: str) -> int:
    """Write the feature vectors as Parquet and return the rows skipped, observed in the same pass."""
    obs = Observation("feature_vectors")
    rows = specimens(spark, base_dir).observe(obs, F.count_if(~usable_measures()).alias("skipped"))
    rows.where(usable_measures()).select(
        "specimen_id", "shape", F.array(*[F.col(c) for c in MEASURES]).alias("features")) \
        .write.mode("overwrite").parquet(out_path)
    return int(obs.get["skipped"])


SPECIMEN_FEATURE_VECTORS_SQL = """
SELECT specimen_id, shape, [m1, m2, n1, n2] AS features FROM specimens
WHERE m1 IS NOT NULL AND m2 IS NOT NULL AND n1 IS NOT NULL AND n2 IS NOT NULL
  AND NOT (CAST(m1 AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(m2 AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(n1 AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(n2 AS VARCHAR) IN ('nan', '-nan'))
"""


def holdout_split_of(df: DataFrame, key: str = "specimen_id", salt: str = "42:") -> DataFrame:
    """Append ``split`` ('train' about 70%, 'test') from a hash of the key; copies fall on one side."""
    return df.withColumn("split", hash_split(F.concat(F.lit(salt), F.col(key).cast("string"))))


def specimen_holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeatable 70/30 split of specimens by a hash of the specimen id."""
    return holdout_split_of(specimens(spark, base_dir)).select("specimen_id", "split")


SPECIMEN_HOLDOUT_SPLIT_SQL = """
SELECT specimen_id,
       CASE WHEN (('0x' || substr(md5('42:' || CAST(specimen_id AS VARCHAR)), 1, 8))::BIGINT) % 10000 < 7000
            THEN 'train' ELSE 'test' END AS split
FROM specimens
"""


def specimen_norm_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """n, mean, sample and population stddev, min and max of the two norms over usable rows.

    The figures behind the one-sigma norm filter: rows with a NULL or NaN norm
    are left out, as the filter leaves them out.
    """
    df = norms(specimens(spark, base_dir)).where(is_number("m") & is_number("n"))
    return describe(df, ["m", "n"], population=True)


SPECIMEN_NORM_STATS_SQL = """
WITH d AS (SELECT sqrt(m1*m1 + m2*m2) AS m, sqrt(n1*n1 + n2*n2) AS n FROM specimens),
ok AS (SELECT * FROM d WHERE m IS NOT NULL AND n IS NOT NULL
         AND NOT (CAST(m AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(n AS VARCHAR) IN ('nan', '-nan')))
SELECT 'm' AS column_name, count(m) AS n, avg(m) AS mean, stddev_samp(m) AS stddev, stddev_pop(m) AS stddev_pop,
       min(m) AS min, max(m) AS max FROM ok
UNION ALL
SELECT 'n', count(n), avg(n), stddev_samp(n), stddev_pop(n), min(n), max(n) FROM ok
"""
