"""Mixing sources to target weights over a tree of domains, languages and sources.

Everything here is DataFrame expressions: texts are read, never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import documents, materialize

LEVELS = ("domain", "lang", "source")
#: Texts count one token for so many bytes.
BYTES_PER_TOKEN = 4
#: Rows whose order within a leaf is compared at once.
BUCKET_ROWS = 1000
#: Leaves that may take or leave a row against their own share to meet the whole budget.
SETTLED_LEAVES = 4


def length_domain(text: str = "text") -> Column:
    """Domain of a document by length: snippets, articles and long reads."""
    size = F.length(F.coalesce(text, F.lit("")))
    return F.when(size < 1000, "snippet").when(size < 10_000, "article").otherwise("long")


def _name(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def _measured(docs: DataFrame, domain: Column) -> DataFrame:
    """Each document as ``row``, with its leaf, token count and a hash for drawing; nulls name a leaf of their own."""
    return docs.select(
        F.struct(*docs.columns).alias("row"),
        _name(domain).alias("_domain"),
        _name(F.col("lang")).alias("_lang"),
        _name(F.col("source")).alias("_source"),
        F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / BYTES_PER_TOKEN).alias("_tokens"),
        F.xxhash64("doc_id", "text").alias("_pick"),
    )


def share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``given``: how ``budget`` of each parent is divided among its children.

    Every child gets its share by ``weight`` unless it can take less
    (``room``); what it leaves goes to its siblings by their weights, again and
    again. In order of room per weight, the children that fill up come first,
    so running sums find all of them in one pass.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), *[c for c in nodes.columns if c.startswith("_")])
    all_of = Window.partitionBy(*parent)
    filled = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    full = nodes.withColumn("full", F.col("room") * rest <= F.col("weight") * (F.col("budget") - filled))
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(all_of)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(all_of)
    given = F.when(F.col("full"), F.col("room")).otherwise(F.col("weight") * left / open_weight)
    return full.withColumn("given", given).drop("full")


def leaf_budgets(
    leaves: DataFrame, budget_share: float, max_epochs: int, flatten: float, weights: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Add ``given``, the tokens for each leaf: the total passes down the tree level by level.

    A node's room is what all leaves below it can give in ``max_epochs``. A
    leaf's shortage is therefore made up by its siblings first, and reaches the
    next level up only when the whole subtree is used up.
    """
    plan = leaves.withColumn("given", F.sum("have").over(Window.partitionBy()) * float(budget_share))
    for depth, level in enumerate(LEVELS):
        parent, own = [f"_{x}" for x in LEVELS[:depth]], [f"_{x}" for x in LEVELS[: depth + 1]]
        nodes = plan.groupBy(*own).agg(
            F.first("given").alias("budget"),
            (F.sum("have") * float(max_epochs)).alias("room"),
            F.pow(F.sum("have").cast("double"), F.lit(float(flatten))).alias("weight"),
        )
        for value, factor in weights.get(level, {}).items():
            asked = F.when(F.col(f"_{level}") == value, F.col("weight") * float(factor)).otherwise(F.col("weight"))
            nodes = nodes.withColumn("weight", asked)
        nodes = nodes.withColumn("weight", F.greatest("weight", F.lit(1e-9)))
        plan = plan.drop("given").join(share_out(nodes, parent).select(*own, "given"), own)
    return plan


def draw_plan(
    measured: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 4,
    flatten: float = 0.7,
    weights: Mapping[str, Mapping[str, float]] | None = None,
    seed: int = 0,
) -> DataFrame:
    """For every leaf: how many whole ``epochs`` it gives, and the ``cut`` up to which it gives one more.

    In each epoch a leaf's rows have a seeded order. The last one ends where the
    leaf's tokens run out, which is mostly inside a row; ``settle`` decides who
    takes that row whole. To find the place, rows are first summed in buckets of
    that order; single rows are compared only within the one bucket where the
    budget runs out, so a leaf with a third of all rows is spread like any other.
    """
    keys = [f"_{x}" for x in LEVELS]
    leaves = measured.groupBy(*keys).agg(F.sum("_tokens").alias("have"), F.count("*").alias("n"))
    plan = leaf_budgets(leaves, budget_share, max_epochs, flatten, weights or {}).select(
        *keys,
        F.when(F.col("have") > 0, F.floor((F.col("given") + 1e-3) / F.col("have"))).otherwise(0).alias("epochs"),
        "have",
        "given",
        F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / BUCKET_ROWS))).cast("int").alias("bits"),
    )
    plan = plan.withColumn("rest", F.floor(F.col("given") + 1e-3 - F.col("epochs") * F.col("have")))
    plan = materialize(plan.withColumn("seed", F.xxhash64(F.lit(seed), "epochs")), "mixing-leaves")
    rows = measured.join(plan, keys).select(
        *keys, "_tokens", "rest", "bits", _order().alias("at"), F.expr("shiftright(at, 63 - bits)").alias("bucket")
    )
    run = Window.partitionBy(*keys).orderBy("bucket")
    border = (
        rows.groupBy(*keys, "bucket", "rest", "bits")
        .agg(F.sum("_tokens").alias("own"))
        .withColumn("upto", F.sum("own").over(run))
        .where("upto > rest")
        .groupBy(*keys)
        .agg(F.min_by(F.struct("bucket", "bits", (F.col("upto") - F.col("own")).alias("before")), "bucket").alias("b"))
        .select(*keys, "b.*")
    )
    border = materialize(border, "mixing-borders")
    inside = (
        rows.drop("bits").join(border, [*keys, "bucket"])
        .withColumn("upto", F.col("before") + F.sum("_tokens").over(Window.partitionBy(*keys).orderBy("at")))
        .groupBy(*keys)
        .agg(
            F.max(F.when(F.col("upto") <= F.col("rest"), F.struct("at", "upto"))).alias("last"),
            F.min(F.when(F.col("upto") > F.col("rest"), F.struct("at", "upto"))).alias("next"),
            F.first("rest").alias("rest"),
            F.first("before").alias("before"),
        )
    )
    filled = F.coalesce("last.upto", "before")
    edges = border.select(*keys, "bucket", "bits").join(inside, keys).select(
        *keys,
        F.coalesce("last.at", F.expr("shiftleft(bucket, 63 - bits) - 1")).alias("without"),
        F.col("next.at").alias("with"),
        (F.col("rest") - filled).alias("short"),
        (F.col("next.upto") - filled).alias("size"),
    )
    cuts = settle(materialize(edges, "mixing-edges")).select(*keys, F.when(F.col("taken"), F.col("with")).otherwise(F.col("without")).alias("cut"))
    everything = F.lit((1 << 63) - 1)
    return materialize(
        plan.join(cuts, keys, "left").select(*keys, "epochs", "seed", F.coalesce("cut", everything).alias("cut")), "mixing-cuts"
    )


def settle(edges: DataFrame) -> DataFrame:
    """Add ``taken``: which leaves take the row in which their tokens run out, so that all of them together keep to the budget.

    Leaf by leaf the parts that are ``short`` of a whole row (``size``) add up,
    siblings first, and whoever completes one takes it. What is then left of the
    budget is made up by changing single leaves, as long as that helps.
    """
    run = Window.partitionBy(F.lit(0)).orderBy(*[f"_{x}" for x in LEVELS[:-1]], F.desc("size"), f"_{LEVELS[-1]}")
    share = F.col("short") / F.col("size")
    upto = F.floor(F.sum(share).over(run) + 0.5)
    edges = materialize(edges.withColumn("taken", upto > F.floor(F.sum(share).over(run) - share + 0.5)), "mixing-settled")
    change = F.when(F.col("taken"), -F.col("size")).otherwise(F.col("size"))
    left = edges.agg(F.sum(F.col("short") - F.when(F.col("taken"), F.col("size")).otherwise(0))).first()[0] or 0
    for _ in range(SETTLED_LEAVES):
        best = edges.withColumn("change", change).withColumn("gap", F.abs(left - F.col("change")))
        best = best.orderBy("gap", *[f"_{x}" for x in LEVELS]).limit(1).first()
        if not best or best["gap"] >= abs(left):
            break
        own = F.lit(True)
        for level in LEVELS:
            own &= F.col(f"_{level}") == best[f"_{level}"]
        edges = edges.withColumn("taken", F.col("taken") != own)
        left -= best["change"]
    return edges


def _order() -> Column:
    """A row's place in the seeded order of its leaf, as a long from 0."""
    return F.shiftrightunsigned(F.xxhash64("seed", "_pick"), 1)


def draw(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``measured`` as often as the plan takes them, numbered by ``_epoch`` from 0."""
    times = F.col("epochs") + F.when(_order() <= F.col("cut"), 1).otherwise(0)
    drawn = measured.join(plan, [f"_{x}" for x in LEVELS]).withColumn("_times", times.cast("int")).where("_times > 0")
    return drawn.withColumn("_epoch", F.explode(F.expr("sequence(0, _times - 1)")))


def mix(docs: DataFrame, domain: Column, **targets) -> DataFrame:
    """The rows of ``docs`` mixed to target weights, with their own columns only.

    ``domain`` names a row's domain; languages and sources come from the
    columns ``lang`` and ``source``. ``targets`` are those of ``draw_plan``:
    the budget as a share of all tokens, the most epochs of a leaf, the power
    that flattens natural sizes, factors on the weights of single values, and
    the seed. A row taken in several epochs is returned as often. Nulls form a
    leaf with the empty name; rows equal in id and text are taken together or
    not at all; texts without tokens cost nothing; an empty table stays empty.
    Other columns may have any names.
    """
    measured = _measured(docs, domain)
    return draw(measured, draw_plan(materialize(measured.drop("row"), "mixing-rows"), **targets)).select("row.*")


def mixed_documents(spark, folder: str) -> DataFrame:
    """The draw from the whole ``documents`` table: a row for each document and epoch in which it is taken.

    The budget equals all tokens there are, by weights that lie between natural
    and equal sizes; small leaves are repeated up to four times. The table has
    no domains, so lengths stand in for them.
    """
    measured = _measured(documents(spark, folder), length_domain())
    own = {"_epoch": "epoch", "_tokens": "tokens", "_domain": "domain", "_lang": "lang", "_source": "source"}
    rows = materialize(measured.select("row.doc_id", "_pick", "_tokens", *[f"_{x}" for x in LEVELS]), "mixing-rows")
    return draw(rows, draw_plan(rows)).select("doc_id", *[F.col(a).alias(b) for a, b in own.items()])
