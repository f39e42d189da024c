"""A Merkle manifest of a dataset: one root digest that vouches for every row, with a proof for each.

Rows are leaves, in the order of their key within each group (a source, say). Every three
neighbouring nodes become one by the digest of their digests, until a group's subroot is
left; the subroots, in group order, lead to the root the same way.

The built levels are stored as node rows. A node row holds the digests of the levels below
it, up to ``LEVELS`` of them, and the link to its own parent row, so the upper part of the
tree is small and a leaf climbs in few steps. A recursive query takes all leaves up at
once: each step adds the siblings on the way and folds the row's present digest with them.
The result is the stored root only if the row is unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import sized, stored

FAN = 3
LEVELS = 5
TOP = 1000  # storeys from this number on belong to the tree over the subroots
ROW_IN_PARTITION = (1 << 33) - 1  # the part of monotonically_increasing_id that counts within a partition


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of all values: ``-`` for NULL, else the byte count, a colon and the value as text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their place ``at`` in their tree, from 0, and the tree's size ``n``.

    Partitions hold ranges of the order, so a large tree is counted in many tasks.
    """
    order = ["tree", *order]
    counted = F.monotonically_increasing_id().bitwiseAND(F.lit(ROW_IN_PARTITION))
    parts = stored(nodes.repartitionByRange(*order).sortWithinPartitions(*order).select("*", F.spark_partition_id().alias("part"), counted.alias("row_no")), "merkle-order")
    by_tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(by_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = parts.groupBy("tree", "part").agg(F.min("row_no").alias("first"), F.count(F.lit(1)).alias("rows"))
    sizes = stored(sizes.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(by_tree).alias("n")), "merkle-sizes")
    return parts.join(sized(sizes, 64), ["tree", "part"]).withColumn("at", F.col("row_no") + F.col("shift")).drop("part", "row_no", "shift")


def _storeys(level: DataFrame, storey: int, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Node rows over the nodes ``(tree, at, n, digest)``, storey by storey, and each tree's last digest."""
    width, rows, tops = FAN ** levels, [], []
    parents = lambda nodes: F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FAN).cast("int")),
                                        lambda i: F.sha2(F.array_join(F.slice(nodes, i * FAN + 1, FAN), ""), 256))
    # As many levels as it takes to leave one node, or all of them if more nodes than fit a row are left.
    needed = sum((F.when(F.col("n") > FAN ** i, 1).otherwise(0) for i in range(levels)), F.lit(0))
    while True:
        storey += 1
        nodes = F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda x: x["digest"])
        row = level.groupBy("tree", F.floor(F.col("at") / width).alias("at")).agg(F.first("n").alias("n"), nodes.alias("nodes"))
        built = F.aggregate(F.slice(F.array(*map(F.lit, range(levels))), F.lit(1), needed), F.array("nodes"), lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))))
        row = stored(row.select("tree", F.lit(storey).alias("storey"), "at", "n", built.alias("levels")), "merkle-nodes")
        rows.append(row)
        above = row.select("tree", "at", F.ceil(F.col("n") / width).alias("n"), F.element_at(F.element_at("levels", -1), 1).alias("digest"))
        tops.append(above.where("n = 1"))
        level = above.where("n > 1")
        if level.isEmpty():
            top = tops[0]
            for other in tops[1:]:
                top = top.union(other)
            return rows, top


CLIMB = """
WITH RECURSIVE climb AS (
  SELECT row, tree, storey, at, present AS folded, CAST('' AS BINARY) AS siblings, CAST(NULL AS STRING) AS subroot FROM {leaves}
  UNION ALL
  SELECT row, up_tree, up_storey, up_at,
         aggregate(runs, folded, (digest, run) -> sha2(concat(run.before, digest, run.after), 256)),
         concat(siblings, unhex(array_join(transform(runs, run -> concat(run.before, run.after)), ''))),
         coalesce(subroot, own_subroot)
  FROM (
    SELECT row, folded, siblings, subroot, own_subroot, up_tree, up_storey, up_at,
           transform(levels, (level, i) -> named_struct(
             'before', array_join(slice(level, places[i] - places[i] % {fan} + 1, places[i] % {fan}), ''),
             'after', array_join(slice(level, places[i] + 2, {fan} - 1 - places[i] % {fan}), ''))) AS runs
    FROM (
      SELECT c.row, c.folded, c.siblings, c.subroot, n.subroot AS own_subroot, n.up_tree, n.up_storey, n.up_at, n.levels,
             transform(n.levels, (level, i) -> CAST(c.at % {width} AS INT) DIV CAST(power({fan}, i) AS INT)) AS places
      FROM climb c JOIN {nodes} n ON c.tree = n.tree AND c.storey + 1 = n.storey AND c.at DIV {width} = n.at
    )
  )
)
SELECT row, folded, siblings, subroot FROM climb WHERE tree IS NULL
"""


@dataclass
class Manifest:
    """``leaves`` has a row for each data row, ``nodes`` the levels above them; ``root`` is None without rows."""

    leaves: DataFrame
    nodes: DataFrame | None
    root: str | None
    levels: int


def build_manifest(df: DataFrame, fields: list[str], key: str, group: str, present: dict[str, Column] | None = None, levels: int = LEVELS) -> Manifest:
    """Build and store the tree over ``df``'s rows.

    A leaf is the digest of ``fields``. ``present`` has the values as they are now, by
    field, if they may differ from those to vouch for; other fields count as unchanged.
    Rows of a group stand in the order of ``key``, NULL first, and then of their digest, so
    rows that share a key keep leaves of their own. Groups stand in byte order, NULL first.
    NULL and empty values have different digests. Columns not named here are ignored.
    """
    now = {f: df[f] for f in fields} | (present or {})
    label = F.coalesce(F.concat(F.lit("="), df[group].cast("string")), F.lit(""))
    rows = stored(df.select(F.monotonically_increasing_id().alias("row"), df[key].alias("key"), label.alias("tree"),
                            leaf_digest([df[f] for f in fields]).alias("digest"), leaf_digest([now[f] for f in fields]).alias("present")), "merkle-leaves")
    leaves = stored(_numbered(rows, ["key", "digest"]), "merkle-leaves")
    if leaves.isEmpty():
        return Manifest(leaves, None, None, levels)
    below, subroots = _storeys(leaves, 0, levels)
    subroots = stored(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("label"), "digest"), ["label"]), "merkle-subroots")
    above, root = _storeys(subroots, TOP, levels)

    links = sized(subroots.select(F.col("label").alias("tree"), F.col("at").alias("place"), F.col("digest").alias("subroot")), 256)
    last = F.col("n") <= FAN ** levels
    nodes = []
    for rows, inner in [(r, True) for r in below] + [(r, False) for r in above]:
        linked = rows.join(links, "tree", "left") if inner else rows.select("*", F.lit(None).cast("long").alias("place"), F.lit(None).cast("string").alias("subroot"))
        nodes.append(linked.select(
            "tree", "storey", "at", F.slice("levels", F.lit(1), F.size("levels") - 1).alias("levels"),
            F.when(~last, F.col("tree")).when(F.lit(inner), "").alias("up_tree"), F.when(last, TOP).otherwise(F.col("storey")).alias("up_storey"),
            F.when(last, F.col("place")).otherwise(F.col("at")).alias("up_at"), F.when(last, F.col("subroot")).alias("subroot")))
    whole = nodes[0]
    for other in nodes[1:]:
        whole = whole.union(other)
    return Manifest(leaves, stored(whole, "merkle-nodes"), root.first()["digest"], levels)


def prove(manifest: Manifest) -> DataFrame:
    """``(key, leaf, subroot, root, proof_sha256, folded_root, verified)`` for every row of the manifest.

    ``proof_sha256`` is the digest of the row's siblings from bottom to top, and
    ``folded_root`` what they and the row as it is now lead to; ``verified`` says whether
    that is the root. Without rows there is no root and the result is empty.
    """
    leaves, spark = manifest.leaves, manifest.leaves.sparkSession
    if manifest.root is None:
        return leaves.select("key", F.col("digest").alias("leaf"), *[F.lit("").alias(c) for c in ("subroot", "root", "proof_sha256", "folded_root")], F.lit(True).alias("verified"))
    start = leaves.select("row", "tree", F.lit(0).alias("storey"), "at", "present")
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)  # every row climbs, however many there are
    try:
        climbed = spark.sql(CLIMB, leaves=start, nodes=manifest.nodes, fan=FAN, width=FAN ** manifest.levels)
        ends = stored(climbed.select("row", "subroot", F.sha2(F.lower(F.hex("siblings")), 256).alias("proof_sha256"), F.col("folded").alias("folded_root")), "merkle-proofs")
    finally:
        spark.conf.set(limit, before)
    root = F.lit(manifest.root)
    return leaves.join(ends, "row").select("key", F.col("digest").alias("leaf"), "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
