"""Match product names that may be spelled differently.

Comparing every delivered name with every catalog name is out of the question, so
pairs must first share something that similar names are sure to share:

* the same numbers in the same order (``5mg`` is not ``50mg``);
* one of their rarest three-letter pieces. An edit destroys three pieces at most,
  so of a name's ``3 d + 1`` rarest pieces one survives ``d`` edits, and it is
  among the rarest of the other name too;
* for names with few different pieces, a common rest after up to ``d`` deletions.

No similar pair is missed, and common pieces such as the end of ``tablet`` bring no
names together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_root

PIECE = 3


def plain_name(name: Column | str) -> Column:
    """A name without regard to letter case, outer spaces and repeated spaces."""
    return F.lower(F.trim(F.regexp_replace(name, " +", " ")))


def _pieces(name: Column) -> Column:
    """Distinct runs of three characters; the name's ends count as characters of their own."""
    padded = F.concat(F.lit("\x02" * (PIECE - 1)), name, F.lit("\x03" * (PIECE - 1)))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - PIECE + 1), lambda i: F.substring(padded, i, F.lit(PIECE))))


def _shortened(name: Column, edits: int) -> Column:
    """All texts left after deleting up to ``edits`` characters."""
    found = F.array(name)
    for _ in range(edits):
        cut = lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, cut))))
    return found


def similar_names(left: DataFrame, right: DataFrame, max_distance: int = 2) -> DataFrame:
    """All pairs of names (left_name, right_name, distance) at most ``max_distance`` edits apart that hold the same numbers.

    Both inputs have one column ``name`` of distinct, plain names.
    """
    ensure_checkpoint_root(left.sparkSession)
    enough = PIECE * max_distance + 1
    numbers = F.array_join(F.regexp_extract_all("name", F.lit("([0-9]+)"), F.lit(1)), " ")
    sides = left.select("name", F.lit(True).alias("is_left")).unionByName(right.select("name", F.lit(False).alias("is_left")))
    names = sides.groupBy("name").agg(F.bool_or("is_left").alias("in_left"), F.bool_or(~F.col("is_left")).alias("in_right"))
    names = names.select("*", numbers.alias("numbers"), _pieces(F.col("name")).alias("pieces")).checkpoint()
    each = names.select("name", "in_left", "in_right", "numbers", F.explode("pieces").alias("piece"))
    spread = each.groupBy("piece").agg(F.count("*").alias("held"))
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("held", "piece"))), 1, enough)  # of one name
    long = names.where(F.size("pieces") >= enough).select("name")
    picked = each.join(long, "name", "left_semi").join(spread, "piece").groupBy("name", "in_left", "in_right", "numbers").agg(rarest.alias("keys"))
    by_piece = picked.select("name", "in_left", "in_right", "numbers", F.explode("keys.piece").alias("key"))
    short = names.where(F.size("pieces") < enough + PIECE * max_distance)
    by_rest = short.select("name", "in_left", "in_right", "numbers", F.explode(_shortened(F.col("name"), max_distance)).alias("key"))
    pairs = None
    for keyed in (by_piece, by_rest):
        a = keyed.where("in_left").select(F.col("name").alias("left_name"), "numbers", "key")
        b = keyed.where("in_right").select(F.col("name").alias("right_name"), "numbers", "key")
        near = F.abs(F.length("left_name") - F.length("right_name")) <= max_distance
        part = a.join(b, ["numbers", "key"]).where(near).withColumn("distance", F.levenshtein("left_name", "right_name", max_distance)).where("distance >= 0")
        pairs = part if pairs is None else pairs.unionByName(part)
    return pairs.select("left_name", "right_name", F.col("distance").cast("long").alias("distance")).distinct()


def feed_matches(feed: DataFrame, med: DataFrame, max_distance: int = 2) -> DataFrame:
    """The catalog product that each line of a raw delivery means, going by its name.

    The nearest catalog name within ``max_distance`` edits that holds the same numbers
    wins, then a product of the line's manufacturer, then the smaller medicine_id. Lines with
    a blank name or without such a product are kept and match nothing; blank catalog names match nothing either.

    Names found as they are need no search. Of products with one name only the first, and
    the first of each manufacturer, can be a match, so a name shared by many is one row in every join.
    """
    lines = feed.select("id", "name", "manufacturer_name", plain_name("name").alias("line_name"))
    products = med.select("medicine_id", "name", "manufacturer_name", plain_name("name").alias("catalog_name")).where("catalog_name <> ''")
    first = F.min(F.struct("medicine_id", F.col("name").alias("catalog_name")))
    of_name = products.groupBy(F.col("catalog_name").alias("plain")).agg(first.alias("any"))
    of_maker = products.where("manufacturer_name <> ''").groupBy(F.col("catalog_name").alias("plain"), "manufacturer_name").agg(first.alias("own"))

    asked = lines.where("line_name <> ''").select(F.col("line_name").alias("name")).distinct()
    known = of_name.select(F.col("plain").alias("name"))
    exact = asked.join(known, "name", "left_semi").select(F.col("name").alias("left_name"), F.col("name").alias("right_name"), F.lit(0).cast("long").alias("distance"))
    found = exact.unionByName(similar_names(asked.join(known, "name", "left_anti"), known, max_distance))
    nearest = found.withColumn("best", F.min("distance").over(Window.partitionBy("left_name"))).where("distance = best")
    nearest = nearest.select(F.col("left_name").alias("line_name"), F.col("right_name").alias("plain"), "distance")

    best_any = nearest.join(of_name, "plain").groupBy("line_name", "distance").agg(F.min("any").alias("any"))
    wanted = lines.where("manufacturer_name <> ''").select("line_name", "manufacturer_name").distinct()
    best_own = nearest.join(wanted, "line_name").join(of_maker, ["plain", "manufacturer_name"]).groupBy("line_name", "manufacturer_name").agg(F.min("own").alias("own"))
    out = lines.join(best_any, "line_name", "left").join(best_own, ["line_name", "manufacturer_name"], "left")
    match = F.coalesce("own", "any")
    return out.select(F.col("id").alias("feed_id"), F.col("name").alias("feed_name"), match["medicine_id"].alias("medicine_id"), match["catalog_name"].alias("catalog_name"), "distance")


FEED_MATCHES_SQL = r"""
WITH lines AS (SELECT row_number() OVER () AS n, *, lower(trim(regexp_replace(name, ' +', ' ', 'g'), ' ')) AS plain FROM catalog_feed),
products AS (SELECT *, lower(trim(regexp_replace(name, ' +', ' ', 'g'), ' ')) AS plain FROM medicines),
pairs AS (
    SELECT l.n, m.medicine_id, m.name, levenshtein(l.plain, m.plain) AS distance,
           row_number() OVER (PARTITION BY l.n ORDER BY levenshtein(l.plain, m.plain),
               CASE WHEN l.manufacturer_name <> '' AND l.manufacturer_name = m.manufacturer_name THEN 0 ELSE 1 END, m.medicine_id) AS place
    FROM lines l JOIN products m ON abs(length(l.plain) - length(m.plain)) <= 2 AND l.plain <> '' AND m.plain <> ''
     AND regexp_extract_all(l.plain, '[0-9]+') = regexp_extract_all(m.plain, '[0-9]+') AND levenshtein(l.plain, m.plain) <= 2
)
SELECT l.id AS feed_id, l.name AS feed_name, p.medicine_id, p.name AS catalog_name, p.distance
FROM lines l LEFT JOIN pairs p ON p.n = l.n AND p.place = 1
"""
