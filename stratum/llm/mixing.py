"""Mixing of text sources to target weights, spread over output shards.

1. Each source gets a share of the mix by its weight, at most ``most`` times its
   own size; what a source cannot take goes to the others by weight.
2. The documents of a source are put in a random order and repeated in that order
   until the target is reached. This line is cut into blocks of equal length.
3. A splitting tree deals the blocks to shards: at each node, a draw from the
   multivariate hypergeometric distribution tells how many blocks of each source
   go to either half. So the quotas are exact, and each shard looks like a random
   part of the whole mix. Shards take disjoint runs of each source's line.
4. Within a shard, documents lie in random order.

All draws follow from the seed and the rows, so another run gives the same mix.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.groups import join_group_values
from stratum.functions.random import fast_uniform
from stratum.functions.ranking import running_sums
from stratum.llm.expressions import let
from stratum.sources.storage import saved

BLOCK = 4096  # words, the unit in which sources are dealt
SHARD = 1 << 20  # words
ROWS_AT_ONCE = 200_000  # of one source, in the task that adds up its sizes
LEVELS_IN_TASK = 8  # of the splitting tree, before its nodes are spread over tasks


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (source_size and weight, one row each) with ``target``: together
    ``share`` of all sizes (no more than ``most``), by weight, none above ``most``
    times its size.

    Sorted by the level at which they fill up, the full sources come first.
    """
    every, order = Window.partitionBy(), Window.orderBy("fills", "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    cap = most * F.col("source_size")
    ranked = sources.withColumn("cap", cap.cast("double")).withColumn("fills", F.coalesce(
        F.try_divide("cap", "weight"), F.lit(float("inf")))).withColumns({
            "left": share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
            "heavier": F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))})
    full = ranked.withColumn("full", (F.col("weight") > 0) & (F.col("cap") * F.col("heavier") <= F.col("left") * F.col("weight")))
    level = F.try_divide(
        share * F.sum("source_size").over(every) - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(every),
        F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0)).over(every))
    return full.withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(
        F.least("cap", F.coalesce(level * F.col("weight"), F.lit(0.0))))).drop("cap", "fills", "left", "heavier", "full")


def hypergeometric(marked: Column, whole: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` balls are marked, of ``whole`` of which ``marked`` are:
    the value at which the distribution function passes ``uniform``. Values more
    than eight standard deviations from the mean are left out."""
    share = F.coalesce(F.try_divide(marked, whole), F.lit(0.0))
    reach = 8 * F.sqrt(drawn * share * (1 - share)) + 8
    low = F.greatest(F.lit(0), drawn + marked - whole, F.floor(drawn * share - reach)).cast("long")
    high = F.least(marked, drawn, F.ceil(drawn * share + reach)).cast("long")

    def following(p: Column, x: Column) -> Column:
        return p * (marked - x) * (drawn - x) / ((x + 1) * F.greatest(whole - marked - drawn + x + 1, F.lit(1)))

    def draw(values: Column) -> Column:
        total = F.aggregate(values, F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum")), lambda at, x: F.struct(
            following(at["p"], x).alias("p"), (at["sum"] + at["p"]).alias("sum")))["sum"]
        start = F.struct(F.lit(1.0).alias("p"), (uniform * total).alias("left"), F.get(values, F.lit(0)).alias("value"))
        return F.aggregate(values, start, lambda at, x: F.when(at["left"] > at["p"], F.struct(
            following(at["p"], x).alias("p"), (at["left"] - at["p"]).alias("left"), (x + 1).alias("value"))).otherwise(
                F.struct(at["p"].alias("p"), F.lit(-1.0).alias("left"), at["value"].alias("value"))))["value"]

    return F.least(high, let(F.sequence(low, high), draw))


def dealt_blocks(sources: DataFrame, depth: int, seed: int) -> DataFrame:
    """For ``sources`` (number, blocks), one row for each block: number, block (from
    0) and shard, one of 2 ** ``depth``. Shards hold equally many blocks, give or
    take one."""
    tree = sources.agg(F.lit(0).cast("long").alias("node"), F.coalesce(F.sum("blocks"), F.lit(0)).alias("size"), F.sort_array(
        F.collect_list(F.struct("number", "blocks"))).alias("quotas"))  # one entry for each source
    for level in range(depth):
        if level == LEVELS_IN_TASK:
            tree = tree.repartition("node")
        half = F.floor((F.col("size") + F.pmod("node", F.lit(2))) / 2)
        start = F.struct(half.alias("drawn"), F.col("size").alias("whole"), F.array().cast("array<bigint>").alias("left"))

        def split(at: Column, quota: Column) -> Column:
            uniform = fast_uniform(seed, f"split {level}", F.col("node"), quota["number"])
            return let(hypergeometric(quota["blocks"], at["whole"], at["drawn"], uniform), lambda n: F.struct(
                (at["drawn"] - n).alias("drawn"), (at["whole"] - quota["blocks"]).alias("whole"),
                F.array_append(at["left"], n).alias("left")))

        def child(side: int, size: Column, taken) -> Column:
            quotas = F.transform("quotas", lambda q, i: F.struct(q["number"].alias("number"), taken(q, i).alias("blocks")))
            return F.struct((2 * F.col("node") + side).alias("node"), size.alias("size"),
                            F.filter(quotas, lambda q: q["blocks"] > 0).alias("quotas"))

        left = F.get("left", F.lit(0))
        tree = tree.withColumn("left", F.aggregate("quotas", start, split)["left"]).select(F.explode(F.array(
            child(0, half, lambda q, i: F.get("left", i)),
            child(1, F.col("size") - half, lambda q, i: q["blocks"] - F.get("left", i)))).alias("child")).select("child.*")
    leaves = tree.select(F.col("node").alias("shard"), F.explode("quotas").alias("quota")).select("shard", "quota.*")
    upto = F.sum("blocks").over(Window.partitionBy("number").orderBy("shard"))  # one row for each shard
    return leaves.withColumn("upto", upto).filter("blocks > 0").select("number", "shard", F.explode(
        F.sequence(F.col("upto") - F.col("blocks"), F.col("upto") - 1)).alias("block"))


def mixed(rows: DataFrame, sources: DataFrame, share: float, most: int, block: int = BLOCK, shard: int = SHARD,
          seed: int = 0) -> DataFrame:
    """A mix of ``rows`` (doc_id, source, size and any more columns) by the weights
    of ``sources`` (source, weight).

    Returns each row once for every time that the mix takes it, with source_size,
    target, shard and place, a random number that orders the shard; rows that it does
    not take come once, without shard and place. The rows of a source add up to its
    target, give or take half a row, and none is taken more than ``most`` times.

    A null source is a source of its own. One without a weight is not taken, nor are
    rows of size null or 0. Equal rows are taken one by one. An empty table gives an
    empty mix."""
    columns = rows.columns
    rows = rows.select(F.struct("*").alias("row"), F.col("source"), F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    weights = sources.select(F.col("source").alias("named"), "weight")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sizes = sizes.join(weights, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").fillna(0, ["weight"])
    found = saved(targets(sizes, share, most).withColumns({
        "number": F.row_number().over(Window.orderBy("source")).cast("long"),
        "blocks": F.ceil(F.col("target") / block)}), "source-targets")
    words = found.agg(F.sum("target")).first()[0] or 0
    depth = max(0, ceil(log2(max(words / shard, 1))))
    blocks = dealt_blocks(found.select("number", "blocks"), depth, seed)

    line = join_group_values(rows, found.drop("weight", "blocks"), ["source"], F.col("row.doc_id"), how="inner").withColumn(
        "random", fast_uniform(seed, "order", "row.doc_id", "size"))
    line = line.withColumn("part", F.floor(F.col("random") * F.ceil(F.col("rows") / ROWS_AT_ONCE)).cast("long"))
    line = running_sums(line, ["number"], [F.col("random"), F.col("row.doc_id"), F.col("size")], {"upto": F.col("size")}, "part")
    starts = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda k: F.col("upto") - F.col("size") + k * F.col("source_size"))
    taken = F.filter(starts, lambda x: (F.col("size") > 0) & (x + F.col("size") / 2 < F.col("target")))
    copies = line.select("row", "number", "source_size", "target", F.explode_outer(taken).alias("start")).withColumn(
        "block", F.floor(F.col("start") / block))
    return copies.join(blocks, ["number", "block"], "left").select(
        *[F.col("row")[c].alias(c) for c in columns], "source_size", "target", "shard",
        F.when(F.col("shard").isNotNull(), F.xxhash64(F.lit(seed), "row.doc_id", "start")).alias("place"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document, and how many words that makes.

    Sources weigh 3, 1 and 2 in turn. The mix is half as long again as the corpus,
    and takes no document more than twice."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long").alias("size"))
    sized = saved(documents, "document-sizes")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = sized.select("source").distinct().select("source", F.get(F.array(F.lit(3), F.lit(1), F.lit(2)), place % 3).alias("weight"))
    return mixed(sized, weights, 1.5, 2).groupBy("doc_id", "size", "source_size", "target").agg(
        F.count("shard").alias("copies")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
