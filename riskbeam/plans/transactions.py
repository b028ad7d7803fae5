"""Jobs over the distinct transactions: profiles, positional cuts, splits, samples and stress tests.

Every job reads only the columns it needs from ``card_txn`` and de-duplicates replayed rows first. The
SQL constants state each result for a SQL engine with views named after the tables (md5 is the shared
keyed hash, so even the random choices agree).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.operators import drift, profile, sampling
from riskbeam.operators.ordering import equal_count_windows, keep_last, row_index, temporal_split as cut_periods
from riskbeam.sources.tables import KEY, LABEL, TIME, transactions

PERIOD_SECONDS = 30 * 24 * 3600

# Distinct transactions, with NaN as NULL for the doubles a job reads.
TX_SQL = """
WITH tx AS (SELECT * REPLACE (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END AS TransactionAmt,
                              CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END AS addr1)
            FROM card_txn QUALIFY row_number() OVER (PARTITION BY TransactionID) = 1)"""

_H = "CAST(('0x' || substr(md5('{salt}:42:' || CAST(TransactionID AS VARCHAR)), 1, 8)) AS BIGINT)"

_INDEXED_SQL = TX_SQL + """,
ix AS (SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS row_idx,
         count(*) OVER () AS n FROM tx)"""


def table_summary_by_period(spark: SparkSession, base_dir: str, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Rows, time range, fraud rate and amount total per 30-day period, plus the whole table."""
    tx = transactions(spark, base_dir, [LABEL, TIME, "TransactionAmt"])
    periods = tx.withColumn("period", F.floor(F.col(TIME) / F.lit(period_seconds)).cast("bigint"))
    return profile.table_summary(periods, ["period"]).select(
        "period", "rows", "first_dt", "last_dt", "fraud_rate", "amount_total")


TABLE_SUMMARY_BY_PERIOD_SQL = TX_SQL + """
SELECT floor(TransactionDT / 2592000)::BIGINT AS period, count(*) AS rows, min(TransactionDT) AS first_dt,
  max(TransactionDT) AS last_dt, avg(isFraud) AS fraud_rate, sum(TransactionAmt) AS amount_total
FROM tx GROUP BY GROUPING SETS ((floor(TransactionDT / 2592000)::BIGINT), ())
"""


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions per class, their share and the negative-to-positive ratio."""
    return profile.class_balance(transactions(spark, base_dir, [LABEL]))


CLASS_BALANCE_SQL = TX_SQL + """,
c AS (SELECT isFraud, count(*) AS rows FROM tx GROUP BY isFraud)
SELECT isFraud, rows, rows / sum(rows) OVER () AS share,
  sum(rows) FILTER (WHERE isFraud = 0) OVER () / nullif(sum(rows) FILTER (WHERE isFraud = 1) OVER (), 0) AS neg_to_pos
FROM c
"""


def fraud_rate_by_time_bin(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Fraud rate in twenty equal-width, right-closed time bins."""
    return profile.rate_by_time_bin(transactions(spark, base_dir, [LABEL, TIME]), bins=bins)


FRAUD_RATE_BY_TIME_BIN_SQL = TX_SQL + """,
b AS (SELECT min(TransactionDT) AS lo, max(TransactionDT) AS hi FROM tx),
x AS (SELECT tx.*, lo, (hi - lo) / 20.0 AS w,
        CASE WHEN hi = lo THEN 0 ELSE least(greatest(ceil((TransactionDT - lo) / ((hi - lo) / 20.0)) - 1, 0), 19) END::INT AS bin
      FROM tx, b)
SELECT bin, lo + bin * w AS bin_start, lo + (bin + 1) * w AS bin_end, count(*) AS rows, avg(isFraud) AS fraud_rate
FROM x GROUP BY bin, lo, w
"""


def amount_density_by_class(spark: SparkSession, base_dir: str, bins: int = 50, clip=(0.0, 2000.0)) -> DataFrame:
    """Density of clipped amounts in 50 bins over each class's own range."""
    tx = transactions(spark, base_dir, [LABEL, "TransactionAmt"])
    return profile.density_histogram(tx, "TransactionAmt", bins, by=[LABEL], clip=clip)


AMOUNT_DENSITY_BY_CLASS_SQL = TX_SQL + """,
v AS (SELECT isFraud, least(greatest(TransactionAmt, 0.0), 2000.0) AS a FROM tx WHERE TransactionAmt IS NOT NULL),
s AS (SELECT isFraud, count(*) AS n,
        CASE WHEN min(a) = max(a) THEN min(a) - 0.5 ELSE min(a) END AS lo,
        CASE WHEN min(a) = max(a) THEN max(a) + 0.5 ELSE max(a) END AS hi FROM v GROUP BY isFraud),
c AS (SELECT v.isFraud, least(floor((a - lo) / ((hi - lo) / 50)), 49)::INT AS bin, count(*) AS rows
      FROM v JOIN s USING (isFraud) GROUP BY ALL),
g AS (SELECT s.*, range::INT AS bin FROM s, range(50))
SELECT g.isFraud, g.bin, lo + g.bin * (hi - lo) / 50 AS bin_start, lo + (g.bin + 1) * (hi - lo) / 50 AS bin_end,
  coalesce(rows, 0) AS rows, coalesce(rows, 0) / (n * (hi - lo) / 50) AS density
FROM g LEFT JOIN c ON g.isFraud = c.isFraud AND g.bin = c.bin
"""


def indexed_transactions(spark: SparkSession, base_dir: str, columns=()) -> DataFrame:
    """Distinct transactions numbered 0..n-1 by (TransactionDT, TransactionID), with n on every row."""
    tx = transactions(spark, base_dir, [TIME, *[c for c in columns if c != TIME]])
    return row_index(tx, [TIME, KEY], total="n")


def row_index_by_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The global time position of every transaction."""
    return indexed_transactions(spark, base_dir).select(KEY, TIME, "row_idx")


ROW_INDEX_BY_TIME_SQL = _INDEXED_SQL + """
SELECT TransactionID, TransactionDT, row_idx FROM ix
"""


def temporal_split(spark: SparkSession, base_dir: str, cuts=(0.5, 0.75)) -> DataFrame:
    """Early, middle and late periods by time-ordered row count."""
    return cut_periods(indexed_transactions(spark, base_dir), cuts).select(KEY, "row_idx", "period")


TEMPORAL_SPLIT_SQL = _INDEXED_SQL + """
SELECT TransactionID, row_idx,
  CASE WHEN row_idx < floor(0.5 * n) THEN 'early' WHEN row_idx < floor(0.75 * n) THEN 'middle' ELSE 'late' END AS period
FROM ix
"""


def equal_count_windows_job(spark: SparkSession, base_dir: str, windows: int = 12, warmup: int = 2) -> DataFrame:
    """Warm-up chunks and equal-count windows over time-ordered transactions; the remainder is dropped."""
    return equal_count_windows(indexed_transactions(spark, base_dir), windows, warmup).select(
        KEY, "row_idx", "window")


EQUAL_COUNT_WINDOWS_SQL = _INDEXED_SQL + """,
c AS (SELECT *, floor(row_idx / floor(n / 14)) AS chunk FROM ix WHERE floor(n / 14) > 0)
SELECT TransactionID, row_idx, CASE WHEN chunk >= 2 THEN (chunk - 1)::INT END AS "window" FROM c WHERE chunk < 14
"""


def keep_newest_rows(spark: SparkSession, base_dir: str, n: int = 50000) -> DataFrame:
    """The newest n transactions by time order."""
    return keep_last(indexed_transactions(spark, base_dir, [LABEL]), n).select(KEY, TIME, LABEL, "row_idx")


KEEP_NEWEST_ROWS_SQL = _INDEXED_SQL + """
SELECT TransactionID, TransactionDT, isFraud, row_idx FROM ix WHERE row_idx >= n - 50000
"""


def min_support_windows(spark: SparkSession, base_dir: str, windows: int = 10, min_positives: int = 5) -> DataFrame:
    """Rows and frauds per walk-forward window, and whether the window has enough frauds to evaluate."""
    w = equal_count_windows(indexed_transactions(spark, base_dir, [LABEL]), windows, 0)
    return w.groupBy("window").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col(LABEL).cast("long")).alias("positives")
    ).withColumn("usable", F.col("positives") >= min_positives)


MIN_SUPPORT_WINDOWS_SQL = _INDEXED_SQL + """,
c AS (SELECT *, (floor(row_idx / floor(n / 10)) + 1)::INT AS "window" FROM ix WHERE floor(n / 10) > 0)
SELECT "window", count(*) AS rows, sum(isFraud)::BIGINT AS positives, sum(isFraud) >= 5 AS usable
FROM c WHERE "window" <= 10 GROUP BY "window"
"""


def stratified_split(spark: SparkSession, base_dir: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """80/20 split that holds out round(0.2 x n) rows of each class, chosen by a keyed hash."""
    tx = transactions(spark, base_dir, [LABEL])
    return sampling.stratified_split(tx, test=test, seed=seed).select(KEY, LABEL, "is_test")


STRATIFIED_SPLIT_SQL = TX_SQL + """,
r AS (SELECT TransactionID, isFraud,
        row_number() OVER (PARTITION BY isFraud ORDER BY """ + _H.format(salt="split") + """, TransactionID) - 1 AS rk,
        count(*) OVER (PARTITION BY isFraud) AS n FROM tx)
SELECT TransactionID, isFraud, rk < floor(n * 0.2 + 0.5) AS is_test FROM r
"""


def undersample_majority(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Every fraud transaction and an equal number of legitimate ones (or the reverse)."""
    tx = transactions(spark, base_dir, [LABEL, "TransactionAmt"])
    return sampling.undersample(tx, seed=seed).select(KEY, LABEL, "TransactionAmt")


UNDERSAMPLE_MAJORITY_SQL = TX_SQL + """,
r AS (SELECT TransactionID, isFraud, TransactionAmt,
        row_number() OVER (PARTITION BY isFraud ORDER BY """ + _H.format(salt="undersample") + """, TransactionID) - 1 AS rk
      FROM tx),
m AS (SELECT min(c) AS k FROM (SELECT count(*) AS c FROM tx GROUP BY isFraud))
SELECT TransactionID, isFraud, TransactionAmt FROM r, m WHERE rk < k
"""


def sample_rows(spark: SparkSession, base_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly min(n, transactions) transactions, the first n by keyed hash."""
    tx = transactions(spark, base_dir, [LABEL, TIME, "TransactionAmt", "ProductCD", "card1"])
    return sampling.sample_n(tx, n, seed)


SAMPLE_ROWS_SQL = TX_SQL + """
SELECT TransactionID, isFraud, TransactionDT, TransactionAmt, ProductCD, card1 FROM tx
ORDER BY """ + _H.format(salt="sample") + """, TransactionID LIMIT 5000
"""


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training weight of every transaction under each class-weighting mode."""
    tx = transactions(spark, base_dir, [LABEL])
    return sampling.class_weights(tx).select(KEY, "mode", LABEL, "weight")


CLASS_WEIGHTS_SQL = TX_SQL + """,
c AS (SELECT count(*)::DOUBLE AS n, count(*) FILTER (WHERE isFraud = 1)::DOUBLE AS pos,
        count(*) FILTER (WHERE isFraud = 0)::DOUBLE AS neg FROM tx),
m AS (SELECT * FROM (VALUES ('w1'), ('w5'), ('w10'), ('ratio'), ('balanced')) AS t(mode))
SELECT TransactionID, mode, isFraud,
  CASE WHEN mode = 'balanced' THEN n / (2 * CASE WHEN isFraud = 1 THEN pos ELSE neg END)
       WHEN isFraud <> 1 THEN 1.0
       WHEN mode = 'w1' THEN 1.0 WHEN mode = 'w5' THEN 5.0 WHEN mode = 'w10' THEN 10.0
       ELSE neg / nullif(pos, 0) END AS weight
FROM tx, c, m
"""


def stress_scale_amounts(spark: SparkSession, base_dir: str, lo: float = 3.0, hi: float = 8.0,
                         seed: int = 42) -> DataFrame:
    """Fraud amounts multiplied by a keyed uniform factor from [3, 8); other rows unchanged."""
    tx = transactions(spark, base_dir, [LABEL, "TransactionAmt"])
    stressed = drift.stress_scale(tx.withColumn("amt_before", F.col("TransactionAmt")), "TransactionAmt",
                                  lo=lo, hi=hi, seed=seed, out="amt_after")
    return stressed.select(KEY, LABEL, "amt_before", "amt_after")


STRESS_SCALE_AMOUNTS_SQL = TX_SQL + """
SELECT TransactionID, isFraud, TransactionAmt AS amt_before,
  CASE WHEN isFraud = 1 THEN TransactionAmt * (3.0 + """ + _H.format(salt="scale") + """ / 4294967296.0 * 5.0)
       ELSE TransactionAmt END AS amt_after
FROM tx
"""


def stress_replace_values(spark: SparkSession, base_dir: str, seed: int = 42, card_share: float = 0.3) -> DataFrame:
    """Card ids of 30% of fraud rows and regions of all fraud rows replaced with unseen ranges."""
    tx = transactions(spark, base_dir, [LABEL, "card1", "addr1"])
    tx = tx.withColumn("card1_before", F.col("card1")).withColumn("addr1_before", F.col("addr1"))
    fraud = F.col(LABEL) == 1
    out = drift.stress_replace(tx, "card1", card_share, 25000, 35000, where=fraud, seed=seed, out="card1_after")
    out = drift.stress_replace(out, "addr1", 1.0, 400, 500, where=fraud & F.col("addr1").isNotNull(), seed=seed,
                               out="addr1_after")
    return out.select(KEY, LABEL, "card1_before", "card1_after", "addr1_before", "addr1_after")


STRESS_REPLACE_VALUES_SQL = TX_SQL + """,
f AS (SELECT TransactionID,
        row_number() OVER (ORDER BY """ + _H.format(salt="replace_card1") + """, TransactionID) - 1 AS rk,
        count(*) OVER () AS m FROM tx WHERE isFraud = 1)
SELECT TransactionID, isFraud, card1 AS card1_before,
  CASE WHEN f.rk < floor(f.m * 0.3) THEN 25000 + """ + _H.format(salt="replace_card1_v") + """ % 10000
       ELSE card1 END::BIGINT AS card1_after,
  addr1 AS addr1_before,
  CASE WHEN isFraud = 1 AND addr1 IS NOT NULL THEN (400 + """ + _H.format(salt="replace_addr1_v") + """ % 100)::DOUBLE
       ELSE addr1 END AS addr1_after
FROM tx LEFT JOIN f USING (TransactionID)
"""


def stress_ramp_windows(spark: SparkSession, base_dir: str, windows: int = 12, warmup: int = 2,
                        seed: int = 42, share: float = 0.4, start_after: int = 6) -> DataFrame:
    """Gradual drift: fraud amounts grow with the window; from the eighth window 40% of fraud card ids change."""
    indexed = indexed_transactions(spark, base_dir, [LABEL, "TransactionAmt", "card1"])
    w = equal_count_windows(indexed, windows, warmup, keep_warmup=False)
    i = F.col("window") - 1
    w = w.withColumn("amt_after", F.when(F.col(LABEL) == 1, F.col("TransactionAmt") * drift.ramp_factor(i, windows))
                     .otherwise(F.col("TransactionAmt")))
    late_fraud = (F.col(LABEL) == 1) & (i > start_after)
    out = drift.stress_replace(w, "card1", share, 25000, 35000, where=late_fraud, seed=seed, by=["window"],
                               out="card1_after", salt="ramp_card1")
    return out.select(KEY, "window", LABEL, "amt_after", "card1_after")


STRESS_RAMP_WINDOWS_SQL = _INDEXED_SQL + """,
c AS (SELECT *, floor(row_idx / floor(n / 14)) AS chunk FROM ix WHERE floor(n / 14) > 0),
w AS (SELECT *, (chunk - 1)::INT AS "window" FROM c WHERE chunk >= 2 AND chunk < 14),
f AS (SELECT TransactionID,
        row_number() OVER (PARTITION BY "window" ORDER BY """ + _H.format(salt="ramp_card1") + """, TransactionID) - 1 AS rk,
        count(*) OVER (PARTITION BY "window") AS m FROM w WHERE isFraud = 1 AND "window" - 1 > 6)
SELECT TransactionID, "window", isFraud,
  CASE WHEN isFraud = 1 THEN TransactionAmt * (1.0 + 4.0 * ("window" - 1) / 12.0) ELSE TransactionAmt END AS amt_after,
  CASE WHEN f.rk < floor(f.m * 0.4) THEN 25000 + """ + _H.format(salt="ramp_card1_v") + """ % 10000
       ELSE card1 END::BIGINT AS card1_after
FROM w LEFT JOIN f USING (TransactionID)
"""
