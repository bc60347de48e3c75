"""Jobs over scraped hotel room prices.

``price`` may be NULL or NaN; both mean "missing" and are never summed,
compared or ranked.  Repeated rows are real observations and each counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators import aggregate, columns, filters, median
from quayside.operators.reducers import apply_reducer
from quayside.sources.csv import read_csv_typed
from quayside.sources.tables import load_table

KEYS = ["hotel_id", "room_id", "checkin", "date_extract"]


def hotels(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "hotel_prices")


def hotel_price_sum_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of present prices and count of all rows per hotel, room, check-in and extract date."""
    return aggregate.group_sum_count(hotels(spark, base_dir), KEYS, "price", "price_sum")


HOTEL_PRICE_SUM_COUNT_SQL = """
SELECT hotel_id, room_id, checkin, date_extract,
       sum(price) FILTER (WHERE NOT isnan(price)) AS price_sum, count(*) AS row_count
FROM hotel_prices GROUP BY hotel_id, room_id, checkin, date_extract
"""


def hotel_price_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows priced above 100 (a caller's predicate); missing prices never pass."""
    return filters.greater_than(hotels(spark, base_dir), "price", 100)


HOTEL_PRICE_FILTER_SQL = "SELECT * FROM hotel_prices WHERE price > 100 AND NOT isnan(price)"


def doubled_price(df: DataFrame) -> DataFrame:
    return columns.derived_column(df, "new_price", F.when(columns.present(df, "price"), F.col("price") * 2))


def derived_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows plus new_price = price * 2 (NULL where the price is missing)."""
    return doubled_price(hotels(spark, base_dir))


DERIVED_COLUMN_SQL = """
SELECT *, CASE WHEN isnan(price) THEN NULL ELSE price * 2 END AS new_price FROM hotel_prices
"""


def hotel_price_approx_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median price per hotel, rank error at most n/1000."""
    return median.approx_median(hotels(spark, base_dir), ["hotel_id"], "price", 0.001)


def room_price_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reducer applied to each room's prices; here the exact median."""
    return apply_reducer(hotels(spark, base_dir), ["room_id"], "price", "median", "price_median")


ROOM_PRICE_MEDIAN_SQL = """
SELECT room_id, median(price) FILTER (WHERE NOT isnan(price))::DOUBLE AS price_median
FROM hotel_prices GROUP BY room_id
"""


def hotel_prices_csv_scan(spark: SparkSession, csv_path: str) -> DataFrame:
    """Hotel prices read from CSV with a header row and inferred types."""
    return read_csv_typed(spark, csv_path)


HOTEL_PRICES_CSV_SCAN_SQL = """
SELECT hotel_id, room_id, checkin, date_extract,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price FROM hotel_prices
"""


def price_rollup(df: DataFrame) -> DataFrame:
    """Keep prices above 100, add the doubled price, sum both and count per key."""
    kept = doubled_price(filters.greater_than(df, "price", 100))
    return kept.groupBy(*KEYS).agg(
        F.sum("price").alias("price_sum"),
        F.sum("new_price").alias("new_price_sum"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
    )


def hotel_price_rollup(spark: SparkSession, csv_path: str) -> DataFrame:
    """The price roll-up over hotel prices read from CSV with inferred types."""
    return price_rollup(read_csv_typed(spark, csv_path))


HOTEL_PRICE_ROLLUP_SQL = """
SELECT hotel_id, room_id, checkin, date_extract, sum(price) AS price_sum,
       sum(price * 2) AS new_price_sum, count(*) AS row_count
FROM hotel_prices WHERE price > 100 AND NOT isnan(price)
GROUP BY hotel_id, room_id, checkin, date_extract
"""


def real_prices(df: DataFrame) -> DataFrame:
    """Rows with a price: the placeholder 99999 and prices that are not positive numbers are no prices."""
    price = F.col("price")
    return df.where((price > 0) & ~F.isnan(price) & (price != 99999))


def hotel_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price of each room and check-in date per scrape, beside that of the scrape before."""
    price = F.col("price")
    stay = ["hotel_id", "room_id", "checkin"]
    priced = real_prices(hotels(spark, base_dir))
    means = priced.groupBy(*stay, "date_extract").agg(F.avg(price).alias("mean_price"))
    earlier = Window.partitionBy(*stay).orderBy("date_extract")
    before = means.withColumns(
        {"previous_extract": F.lag("date_extract").over(earlier), "previous_price": F.lag("mean_price").over(earlier)}
    )
    return before.withColumn("change_ratio", F.col("mean_price") / F.col("previous_price"))


HOTEL_PRICE_CHANGES_SQL = """
WITH means AS (
  SELECT hotel_id, room_id, checkin, date_extract, avg(price) AS mean_price FROM hotel_prices
  WHERE price > 0 AND NOT isnan(price) AND price <> 99999 GROUP BY ALL)
SELECT *, lag(date_extract) OVER w AS previous_extract, lag(mean_price) OVER w AS previous_price,
       mean_price / lag(mean_price) OVER w AS change_ratio
FROM means WINDOW w AS (PARTITION BY hotel_id, room_id, checkin ORDER BY date_extract)
"""


def hotel_current_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hotel and check-in date: rooms on offer, and the cheapest at its latest known price.

    A room's offer is its lowest price at the latest scrape that has one.  On
    equal prices the offer scraped last wins, then the smallest room number.
    """
    priced = real_prices(hotels(spark, base_dir))
    latest = F.max(F.struct("date_extract", (-F.col("price")).alias("less"))).alias("latest")
    rooms = priced.groupBy("hotel_id", "checkin", "room_id").agg(latest)
    day = F.col("latest.date_extract")
    offer = F.struct((-F.col("latest.less")).alias("price"), (-F.unix_date(day)).alias("age"), "room_id", day.alias("date_extract"))
    best = rooms.groupBy("hotel_id", "checkin").agg(F.count(F.lit(1)).alias("rooms"), F.min(offer).alias("best"))
    return best.select("hotel_id", "checkin", "rooms", "best.room_id", "best.price", "best.date_extract")


HOTEL_CURRENT_OFFERS_SQL = """
WITH offers AS (
  SELECT hotel_id, room_id, checkin, date_extract, min(price) AS price FROM hotel_prices
  WHERE price > 0 AND NOT isnan(price) AND price <> 99999
  GROUP BY hotel_id, room_id, checkin, date_extract
  QUALIFY row_number() OVER (PARTITION BY hotel_id, room_id, checkin ORDER BY date_extract DESC) = 1)
SELECT hotel_id, checkin, count(*) OVER (PARTITION BY hotel_id, checkin) AS rooms, room_id, price, date_extract
FROM offers
QUALIFY row_number() OVER (PARTITION BY hotel_id, checkin ORDER BY price, date_extract DESC, room_id) = 1
"""
