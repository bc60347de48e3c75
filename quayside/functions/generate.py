"""Reproducible fake rows as column expressions over ``spark.range``.

Every draw hashes ``(seed, field, id[, position])`` with ``xxhash64``, so
a row's values depend only on its id and the seed, never on partitioning or
task order (``rand(seed)`` does depend on them).  Each field hashes its own
name, so columns are not correlated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def draw(seed: int, field: str, n: int, *extra: Column, id_col: str = "id") -> Column:
    """A value in ``0 .. n-1`` drawn from the row's id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col(id_col), *extra), F.lit(n))


# Base-26 digits as Spark's conv() writes them, and the letters they stand for.
BASE26_DIGITS = "0123456789ABCDEFGHIJKLMNOP"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
LETTERS_PER_DRAW = 12


def random_letters(seed: int, field: str, size: int, id_col: str = "id") -> Column:
    """``size`` letters a-z.

    Each draw is a hash reduced modulo 26^12 and written in base 26, which
    yields 12 letters at once (the modulo's bias is below 0.6%).  Draws are
    numbered by block, so every block of a text is independent.
    """
    blocks = []
    for b in range((size + LETTERS_PER_DRAW - 1) // LETTERS_PER_DRAW):
        h = F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col(id_col), F.lit(b)), F.lit(26**LETTERS_PER_DRAW))
        blocks.append(F.lpad(F.conv(h.cast("string"), 10, 26), LETTERS_PER_DRAW, "0"))
    digits = F.concat(*blocks) if len(blocks) > 1 else blocks[0]
    return F.translate(F.substring(digits, 1, size), BASE26_DIGITS, LETTERS)


def random_date(seed: int, field: str = "date", id_col: str = "id") -> Column:
    """Year 2000..2018, month 1..12 and day 1..28, drawn separately."""
    return F.make_date(
        F.lit(2000) + draw(seed, f"{field}.year", 19, id_col=id_col).cast("int"),
        F.lit(1) + draw(seed, f"{field}.month", 12, id_col=id_col).cast("int"),
        F.lit(1) + draw(seed, f"{field}.day", 28, id_col=id_col).cast("int"),
    )


def posts_from_ids(ids: DataFrame, seed: int, id_col: str = "id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Fake posts for the integer ids of ``ids``; ``keep`` names extra columns to carry along.

    The id becomes decimal text; author (10 letters), date, tweet (200
    letters) and rate (0..5) are drawn from the id and the seed only.
    """
    return ids.select(
        F.col(id_col).cast("string").alias("id"),
        random_letters(seed, "author", 10, id_col).alias("author"),
        random_date(seed, id_col=id_col).alias("date_tweet"),
        random_letters(seed, "tweet", 200, id_col).alias("tweet"),
        draw(seed, "rate", 6, id_col=id_col).cast("int").alias("rate"),
        *[F.col(c) for c in keep],
    )


def generate_posts(spark: SparkSession, n: int, seed: int, num_partitions: int | None = None) -> DataFrame:
    """``n`` fake posts: ids "0".."n-1", 10-letter author, date, 200-letter tweet, rate 0..5."""
    base = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(n)
    return posts_from_ids(base, seed)
