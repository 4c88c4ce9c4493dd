"""What staff and tools put forward for listings: prices, competing offers and search words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercatus.functions.text import clean_text
from mercatus.sources.tables import read_table

COMPETITIVE_GAP = 5
AVERAGE_GAP = 15
MAX_KEYWORDS = 25


def _percent(part: Column, whole: Column) -> Column:
    return F.round(100 * part / whole, 2).cast("decimal(18,2)")


def positions(listings: DataFrame, offers: DataFrame) -> DataFrame:
    """Each priced listing against the lowest shown price of other sellers.

    ``lowest`` up to that price, ``competitive`` up to 5 % above it or without
    offers, ``above_average`` up to 15 %, else ``highest``. Offers without a
    positive price count only as sellers.
    """
    shown = F.when(F.col("price") > 0, F.col("price"))
    found = offers.groupBy("listing_id").agg(
        F.min(shown).alias("lowest_offer"), F.max(shown).alias("highest_offer"), F.sum("seller_count").alias("sellers"))
    gap = F.col("price") - F.col("lowest_offer")
    share = 100 * gap / F.col("lowest_offer")
    position = (F.when(gap <= 0, "lowest").when(gap.isNull() | (share <= COMPETITIVE_GAP), "competitive")
                .when(share <= AVERAGE_GAP, "above_average").otherwise("highest"))
    return (listings.where("price > 0").select("listing_id", "instance_id", "sku", "price")
            .join(found, "listing_id", "left")
            .select("listing_id", "instance_id", "sku", "price", "lowest_offer", "highest_offer",
                    F.coalesce("sellers", F.lit(0)).alias("sellers"), gap.alias("gap"),
                    _percent(gap, F.col("lowest_offer")).alias("gap_percent"), position.alias("position")))


def price_impacts(suggestions: DataFrame, listings: DataFrame, products: DataFrame) -> DataFrame:
    """Margin over cost at each suggested price, and its change from the current price, in percent.

    Each is 0 where one of its two amounts is unknown or 0.
    """
    current = (listings.select("listing_id", "instance_id", "sku", F.col("price").alias("current_price"), "product_id")
               .join(products.select("product_id", "cost"), "product_id", "left"))
    new, cost, old = F.col("price"), F.col("cost"), F.col("current_price")
    known = lambda a, b, value: F.when((a != 0) & (b != 0), value).otherwise(0).cast("decimal(18,2)")
    return (suggestions.select("note_id", "listing_id", "price", "suggested_at").join(current, "listing_id")
            .select("note_id", "listing_id", "instance_id", "sku", "suggested_at", "current_price",
                    new.alias("new_price"), "cost", known(new, cost, _percent(new - cost, new)).alias("margin_percent"),
                    known(new, old, _percent(new - old, old)).alias("change_percent")))


def keywords_covered(keywords: DataFrame, listings: DataFrame) -> DataFrame:
    """Whether the first 25 keywords of each listing occur in its title, bullets and search terms.

    Upper and lower case are alike, blank keywords are left out, and of
    repeated ones the first counts.
    """
    word = F.lower(clean_text("keyword"))
    first = (keywords.select("listing_id", word.alias("keyword"), "position").where("keyword IS NOT NULL")
             .groupBy("listing_id", "keyword").agg(F.min("position").alias("position")))
    rank = F.row_number().over(Window.partitionBy("listing_id").orderBy(F.asc_nulls_last("position"), "keyword"))
    first = first.withColumn("rank", rank).where(F.col("rank") <= MAX_KEYWORDS)
    has = lambda text: F.coalesce(F.contains(F.lower(text), F.col("keyword")), F.lit(False))
    title, terms = has(F.col("title")), has(F.col("search_terms"))
    bullets = F.coalesce(F.exists("bullets", has), F.lit(False))
    return (first.join(listings.select("listing_id", "instance_id", "sku", "title", "bullets", "search_terms"),
                       "listing_id")
            .select("listing_id", "instance_id", "sku", "rank", "keyword", title.alias("in_title"),
                    bullets.alias("in_bullets"), terms.alias("in_search_terms"),
                    (title | bullets | terms).alias("covered")))


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------

def _notes(spark: SparkSession, base: str, kind: str) -> DataFrame:
    return read_table(spark, base, "market_notes").where(F.col("kind") == kind)


def competitor_position(spark: SparkSession, base: str) -> DataFrame:
    return positions(read_table(spark, base, "listings"), _notes(spark, base, "offer"))


def price_change_impact(spark: SparkSession, base: str) -> DataFrame:
    return price_impacts(_notes(spark, base, "suggestion"), read_table(spark, base, "listings"),
                         read_table(spark, base, "products"))


def keyword_coverage(spark: SparkSession, base: str) -> DataFrame:
    return keywords_covered(_notes(spark, base, "keyword"), read_table(spark, base, "listings"))
