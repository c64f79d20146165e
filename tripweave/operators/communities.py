"""Communities: groups of places that exchange more trips among themselves than chance would bring.

A grouping's quality (modularity) is the sum over its groups of
``inner / m - (ends / 2m)^2``: the share of trips inside the group less the
share expected if all trip ends met at random.  Places move one by one to
better groups until no single move raises it.

Every round finds the best move of each place at once.  Half of these moves
are tried together; if the quality does not rise, only moves that share no
group are made, whose gains add up exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.operators.graph import DEFAULT_BROADCAST_ROWS
from tripweave.session import cut_lineage

#: A move has to raise the quality by more than this.
LEAST_GAIN = 5e-10


def _links(pairs: DataFrame) -> DataFrame:
    """``(id, other, n)``: trips between two places whatever their direction, listed for both; round trips once."""
    there, back = (F.struct(F.col(a).alias("id"), F.col(b).alias("other")) for a, b in (("src", "dst"), ("dst", "src")))
    return (pairs.select(F.explode(F.when(F.col("src") == F.col("dst"), F.array(there)).otherwise(F.array(there, back))).alias("link"), "n")
            .groupBy("link").agg(F.sum("n").alias("n")).select("link.*", "n"))


class _Grouping:
    """Places with the groups they are in: ``members(id, ends, home)``."""

    def __init__(self, links: DataFrame, members: DataFrame, trips: float, small: bool):
        self.links, self.members, self.trips, self.small = links, cut_lineage(members), trips, small

    def side(self, df: DataFrame) -> DataFrame:
        """A table with at most a row for each place, for a join: broadcast if there are few places."""
        return F.broadcast(df) if self.small else df

    def inside(self) -> DataFrame:
        """Links whose two places are in the same group."""
        home, other = self.members.select("id", "home"), self.members.select(F.col("id").alias("other"), F.col("home").alias("target"))
        return self.links.join(self.side(home), "id").join(self.side(other), "other").where("home = target")

    def quality(self) -> float:
        twice = F.sum(F.when(F.col("id") == F.col("other"), 2 * F.col("n")).otherwise(F.col("n")))
        inner = (self.inside().agg(twice).first()[0] or 0) / 2
        chance = self.members.groupBy("home").agg(F.sum("ends").alias("ends")).agg(F.sum(F.pow(F.col("ends") / (2 * self.trips), F.lit(2))))
        return inner / self.trips - chance.first()[0]

    def better_moves(self, fresh: Column) -> DataFrame:
        """``(id, home, target, gain)``: each place's best move, if it has a good one; ``fresh`` names a group of its own."""
        other = self.members.select(F.col("id").alias("other"), F.col("home").alias("target"))
        none = F.lit(0).cast("long").alias("n")
        choices = (self.links.where("id != other").join(self.side(other), "other").select("id", "target", "n")
                   .unionByName(self.members.select("id", F.col("home").alias("target"), none))
                   .unionByName(self.members.select("id", fresh.alias("target"), none))
                   .groupBy("id", "target").agg(F.sum("n").alias("n")))
        sizes = self.members.groupBy(F.col("home").alias("target")).agg(F.sum("ends").alias("size"))
        stays = F.col("home") == F.col("target")
        others = F.coalesce("size", F.lit(0)) - F.when(stays, F.col("ends")).otherwise(0)
        worth = F.col("n") / self.trips - F.col("ends") / (2 * self.trips) * (others / self.trips)
        return (choices.join(self.side(self.members), "id").join(self.side(sizes), "target", "left")
                .select("id", "home", "target", worth.alias("worth"), stays.alias("stays"))
                .groupBy("id", "home").agg(F.max(F.struct("worth", "target")).alias("best"), F.max(F.when(F.col("stays"), F.col("worth"))).alias("now"))
                .select("id", "home", "best.target", (F.col("best.worth") - F.col("now")).alias("gain"))
                .where((F.col("gain") > LEAST_GAIN) & (F.col("home") != F.col("target"))))

    def moved(self, moves: DataFrame) -> _Grouping:
        members = self.members.join(self.side(moves.select("id", "target")), "id", "left").select(
            "id", "ends", F.coalesce("target", "home").alias("home"))
        return _Grouping(self.links, members, self.trips, self.small)


def _apart(moves: DataFrame) -> DataFrame:
    """The moves that gain most in both groups they touch: no two of them share a group."""
    top = moves.select(F.explode(F.array("home", "target")).alias("touched"), F.struct("gain", "id").alias("move")).groupBy(
        "touched").agg(F.max("move").alias("top"))
    winners = top.select(F.col("top.id").alias("id")).groupBy("id").count().where("count = 2").select("id")
    return moves.join(winners, "id", "left_semi")


def communities(pairs: DataFrame, start: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``(id, community, trips, inside_trips)`` for every place of ``pairs``.

    ``pairs`` are ``(src, dst, n)`` without NULLs; direction plays no part.  ``start`` gives a first
    grouping ``(id, group)``, which the result is never worse than; places without one start alone.
    ``community`` is the smallest id in it, ``trips`` those that start or end at the place (round
    trips once), ``inside_trips`` those of them that stay in its community.
    """
    links = cut_lineage(_links(pairs))
    own = F.when(F.col("id") == F.col("other"), 2 * F.col("n")).otherwise(F.col("n"))
    places = cut_lineage(links.groupBy("id").agg(F.sum("n").alias("trips"), F.sum(own).alias("ends")))
    n_places, ends = places.agg(F.count(F.lit(1)), F.sum("ends")).first()
    first = places.join(start.select("id", "group"), "id", "left").select(
        "id", "ends", F.coalesce(F.concat(F.lit("given "), F.col("group").cast("string")), F.concat(F.lit("0 "), F.col("id").cast("string"))).alias("home"))
    grouping = _Grouping(links, first, (ends or 2) / 2, n_places <= broadcast_rows)
    quality, rounds = grouping.quality() if n_places else 0.0, 0
    while n_places:
        rounds += 1
        moves = cut_lineage(grouping.better_moves(F.concat(F.lit(f"{rounds} "), F.col("id").cast("string"))))
        if moves.isEmpty():
            break
        tried = grouping.moved(moves.where(F.pmod(F.xxhash64("id", F.lit(rounds)), F.lit(2)) == 0))
        reached = tried.quality()
        if reached <= quality + LEAST_GAIN:
            tried = grouping.moved(_apart(moves))
            reached = tried.quality()
        grouping, quality = tried, reached
    names = grouping.members.groupBy("home").agg(F.min("id").alias("community"))
    inside = grouping.inside().groupBy("id").agg(F.sum("n").alias("inside_trips"))
    return (places.join(grouping.members.select("id", "home"), "id").join(names, "home").join(inside, "id", "left")
            .select("id", "community", "trips", F.coalesce("inside_trips", F.lit(0)).alias("inside_trips")))
