"""Mixing document sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix. Of all
rates up to ``max_copies`` that give each source its target number of words, the
ones closest to 1 in relative entropy are ``min(max_copies, exp(tilt * size))``,
with one tilt a source. The tilts are the solution of a convex dual problem, found
by Newton steps whose sums Spark computes over counts of equal sizes. Rates are
then rounded into whole copies so that every source ends near its target.

The documents are read once; later steps use a narrow table of their sizes. The
driver holds one row for each source, the list that the mix's weights refer to.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesmart.session import scratch_dir

WORD = r"[^\x20\x09-\x0D]+"
BINS = 1000


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def word_targets(sizes: dict[str | None, int], weights: list[float], share: float, max_copies: int) -> dict[str | None, float]:
    """Words that each source should give.

    Sources in code point order, None last, take the weights in turn and share
    ``share`` times all words. What exceeds ``max_copies`` times a source's words
    goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left = min(share, max_copies) * sum(sizes.values())
    targets: dict[str | None, float] = {}
    open_sources = order
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if left * weight[s] / total >= max_copies * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_sources}
        targets |= {s: float(max_copies * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def _by_source(spark: SparkSession, rows: list[dict], fields: str) -> DataFrame:
    """A small table with one or a few rows for each source, made without Python workers."""
    kind = f"array<struct<mix_source: string, {fields}>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), kind)))


def _with(df: DataFrame, small: DataFrame, *also: str) -> DataFrame:
    """Add the columns of a per-source table."""
    on = df["source"].eqNullSafe(small["mix_source"])
    for name in also:
        on &= df[name] == small[f"mix_{name}"]
    return df.join(F.broadcast(small), on).drop("mix_source", *(f"mix_{name}" for name in also))


def _rate(max_copies: int) -> Column:
    exponent = F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(math.log(max_copies)))
    return F.when(F.col("full"), F.lit(float(max_copies))).otherwise(F.exp(exponent))


def _tilts(counts: DataFrame, sources: dict[str | None, dict], max_copies: int, steps: int = 60) -> None:
    """Newton's method on every source's dual at once, kept inside a shrinking bracket."""
    spark = counts.sparkSession
    for s in sources.values():
        s |= {"tilt": 0.0, "low": -math.inf, "high": math.inf, "full": s["target"] >= max_copies * s["words"] * (1 - 1e-9)}
    for _ in range(steps):
        open_rows = [{"mix_source": k, "tilt": s["tilt"], "mean": s["mean"], "full": False}
                     for k, s in sources.items() if not s["full"] and not s.get("solved")]
        if not open_rows:
            return
        rate, words = _rate(max_copies), F.col("size") * F.col("n")
        sums = (_with(counts, _by_source(spark, open_rows, "tilt double, mean double, full boolean"))
                .groupBy("source").agg(F.sum(words * rate).alias("value"),
                                       F.sum(F.when(rate < max_copies, words * rate * F.col("size") / F.col("mean"))).alias("slope")))
        for row in sums.collect():
            s = sources[row["source"]]
            gap = s["target"] - row["value"]
            if abs(gap) <= 1e-7 * s["target"]:
                s["solved"] = True
                continue
            s["low" if gap > 0 else "high"] = s["tilt"]
            step = s["tilt"] + gap / row["slope"] if row["slope"] else math.inf
            if not s["low"] < step < s["high"] or abs(step - s["tilt"]) > 8:
                if math.isinf(s["low"]) or math.isinf(s["high"]):
                    step = s["tilt"] + math.copysign(1 + abs(s["tilt"]), gap)
                else:
                    step = (s["low"] + s["high"]) / 2
            s["tilt"] = step


def _edges(points: DataFrame, goals: dict[tuple, float], start: float, width: float) -> dict[tuple, float]:
    """For each ``(source, part)`` of the points the place below which their weights add up to the goal.

    Three rounds of equal bins narrow down where the sum meets it, so no source is sorted or gathered.
    """
    spark = points.sparkSession
    found = {k: {"from": start, "width": width, "below": 0} for k in goals}
    for _ in range(3):
        rows = [{"mix_source": k[0], "mix_part": k[1], "from": s["from"], "width": s["width"], "rest": goals[k] - s["below"]} for k, s in found.items()]
        binned = (_with(points, _by_source(spark, rows, "mix_part long, `from` double, width double, rest double"), "part")
                  .withColumn("bin", F.floor((F.col("at") - F.col("from")) / F.col("width") * BINS))
                  .where(F.col("bin").between(0, BINS - 1))
                  .groupBy("source", "part", "bin", "rest").agg(F.sum("weight").alias("sum")))
        before = F.sum("sum").over(Window.partitionBy("source", "part").orderBy("bin")) - F.col("sum")
        met = (binned.withColumn("before", before).where(F.col("before") <= F.col("rest"))
               .groupBy("source", "part").agg(F.max(F.struct("bin", "before")).alias("last")))
        for row in met.collect():
            s = found[row["source"], row["part"]]
            s["width"] /= BINS
            s["from"] += row["last"]["bin"] * s["width"]
            s["below"] += row["last"]["before"]
    return {k: s["from"] for k, s in found.items()}


def _shifts(rated: DataFrame, sources: dict[str | None, dict], max_copies: int) -> None:
    """For each source the shift of its rounding at which the copies' words reach the target.

    A document gains its k-th copy at the shift ``k - rate - draw``.
    """
    gains = rated.select("source", F.lit(0).alias("part"), F.col("size").alias("weight"), "level",
                         F.explode(F.sequence(F.lit(1), F.lit(max_copies))).alias("k")).withColumn("at", F.col("k") - F.col("level"))
    shifts = _edges(gains, {(k, 0): s["target"] for k, s in sources.items()}, -float(max_copies) - 1, 2.0 * max_copies + 2)
    for (name, _), shift in shifts.items():
        sources[name] |= {"shift": shift, "changes": []}


def _corrections(rounded: DataFrame, sources: dict[str | None, dict], max_copies: int) -> None:
    """Single copies to add or take away so that each source comes within its smallest documents of the target.

    In turn, the largest size that still fits the gap is used as often as it fits. Of the
    documents of that size, those with a level below the change's ``cutoff`` take part.
    """
    spark = rounded.sparkSession
    free = _stored(rounded.groupBy("source", "size").agg(
        F.count_if(F.col("copies") < max_copies).alias("more"), F.count_if(F.col("copies") > 0).alias("less")), "mix-free")
    for row in rounded.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("words")).collect():
        sources[row["source"]] |= {"gap": round(sources[row["source"]]["target"] - row["words"]), "below_size": None}
    part = {}
    while True:
        rows = [{"mix_source": k, "up": s["gap"] > 0, "most": min(abs(s["gap"]), s["below_size"] or abs(s["gap"]))}
                for k, s in sources.items() if s.get("gap")]
        if not rows:
            break
        sizes = (_with(free, _by_source(spark, rows, "up boolean, most long"))
                 .withColumn("n", F.when(F.col("up"), F.col("more")).otherwise(F.col("less")))
                 .where((F.col("size") > 0) & (F.col("size") <= F.col("most")) & (F.col("n") > 0))
                 .groupBy("source").agg(F.max(F.struct("size", "n")).alias("best")).collect())
        served = {row["source"] for row in sizes}
        for key in [r["mix_source"] for r in rows if r["mix_source"] not in served]:
            sources[key]["gap"] = 0
        for row in sizes:
            s, (size, n) = sources[row["source"]], row["best"]
            times, sign = min(n, abs(s["gap"]) // size), 1 if s["gap"] > 0 else -1
            change = {"size": size, "change": sign, "cutoff": max_copies + 2.0}
            s["changes"].append(change)
            if times < n:
                part[row["source"], size] = change | {"times": times}
            s["gap"] -= sign * times * size
            s["below_size"] = size - 1
            if not s["below_size"]:
                s["gap"] = 0
    if part:
        small = _by_source(spark, [{"mix_source": k, "mix_size": size, "change": c["change"]} for (k, size), c in part.items()], "mix_size long, change long")
        able = _with(rounded, small, "size").where((F.col("copies") + F.col("change")).between(0, max_copies))
        points = able.select("source", F.col("size").alias("part"), F.lit(1).alias("weight"), F.col("level").alias("at"))
        for (name, size), cutoff in _edges(points, {k: c["times"] for k, c in part.items()}, 0.0, max_copies + 2.0).items():
            next(c for c in sources[name]["changes"] if c["size"] == size)["cutoff"] = cutoff


def _measures(docs: DataFrame, key: str, source: str, text: str) -> list[Column]:
    """Source, size and draw of each row. The draw depends on the row alone, so reruns agree."""
    content = docs[text].cast("string")
    draw = F.pmod(F.xxhash64(docs[key], content, F.lit(17)), F.lit(1 << 40)) / float(1 << 40)
    return [docs[source].cast("string").alias("source"), draw.alias("draw"),
            F.coalesce(F.regexp_count(content, F.lit(WORD)).cast("long"), F.lit(0).cast("long")).alias("size")]


def _with_levels(measured: DataFrame, sources: dict[str | None, dict], max_copies: int) -> DataFrame:
    """Add ``level``, the rate plus the draw."""
    tilts = [{"mix_source": k, "tilt": round(s["tilt"], 9), "mean": s["mean"], "full": s["full"]} for k, s in sources.items()]
    level = _rate(max_copies) + F.when(F.col("full"), 0.0).otherwise(F.col("draw"))
    return _with(measured, _by_source(measured.sparkSession, tilts, "tilt double, mean double, full boolean")).withColumn("level", level).drop("tilt", "mean", "full", "draw")


def _with_copies(rated: DataFrame, sources: dict[str | None, dict], max_copies: int) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``; every row is decided on its own."""
    totals = [{"mix_source": k, "source_size": s["words"], **{n: s[n] for n in ("target", "shift", "full", "changes")}} for k, s in sources.items()]
    small = _by_source(rated.sparkSession, totals, "source_size long, target double, shift double, full boolean, "
                                                   "changes array<struct<size: long, change: long, cutoff: double>>")
    copies = F.when(F.col("full"), max_copies).otherwise(F.greatest(F.lit(0), F.least(F.lit(max_copies), F.floor(F.col("level") + F.col("shift"))))).cast("long")
    change = F.get(F.filter("changes", lambda c: (c["size"] == F.col("size")) & (F.col("level") < c["cutoff"])), F.lit(0))["change"]
    changed = F.col("copies") + F.coalesce(change, F.lit(0))
    return (_with(rated, small).withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(F.lit(0).cast("long")))
            .withColumn("copies", F.when(changed.between(0, max_copies), changed).otherwise(F.col("copies"))).drop("shift", "full", "changes"))


def _balance(sizes: DataFrame, weights: list[float], share: float, max_copies: int) -> tuple[dict[str | None, dict], DataFrame]:
    """What decides the copies in each source, and the stored rows with their levels."""
    counts = _stored(sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mix-counts")
    sources = {row["source"]: {"words": row["words"], "mean": row["words"] / row["n"] or 1.0}
               for row in counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words"), F.sum("n").alias("n")).collect()}
    for name, target in word_targets({k: s["words"] for k, s in sources.items()}, weights, share, max_copies).items():
        sources[name]["target"] = target
    _tilts(counts, sources, max_copies)
    rated = _stored(_with_levels(sizes, sources, max_copies), "mix-rates")
    _shifts(rated, sources, max_copies)
    _corrections(_with_copies(rated, sources, max_copies), sources, max_copies)
    return sources, rated


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, max_copies: int = 2,
                key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``(key, size, source_size, target, copies, taken)`` for every row of ``docs``.

    ``size`` counts the words of a text (NULL: 0), ``taken`` is ``copies * size``.
    A NULL source is a source of its own. Rows with equal keys are kept apart.
    Documents without words have no copies to give and take 0. The same rows
    give the same result, however they are partitioned.
    """
    sizes = _stored(docs.select(docs[key].alias("key"), *_measures(docs, key, source, text)), "mix-sizes")
    sources, rated = _balance(sizes, weights, share, max_copies)
    return _with_copies(rated, sources, max_copies).select(
        F.col("key").alias(key), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_to_mix(docs: DataFrame, weights: list[float], share: float = 1.5, max_copies: int = 2,
                  key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` takes it.

    Every row's copies follow from the row and its source's figures, so texts are not
    shuffled, and rows that share a key or have none keep their own number of copies.
    """
    sizes = _stored(docs.select(*_measures(docs, key, source, text)), "mix-sizes")
    sources, _ = _balance(sizes, weights, share, max_copies)
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), *_measures(docs, key, source, text))
    taken = _with_copies(_with_levels(rows, sources, max_copies), sources, max_copies).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).select("row.*")
