"""Mixing sources to target weights by temperature, as passes over permuted blocks.

A source holding the share ``p`` of all tokens gets a weight in proportion to ``p ** a``.
With the exponent ``a`` at 1 the mix follows the corpus; towards 0 all sources weigh the
same and small ones are repeated more often. The exponent is found by bisection, as the
flattest mix that keeps to the limit on repetition and to a wanted entropy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.stored import stored

MAX_PASSES = 4.0
BLOCKS = 1024
HALVINGS = 4  # bisection steps taken in one pass over the sources
ROUNDS = 6


def mixing_exponent(sources: DataFrame, max_passes: float = MAX_PASSES, entropy: float | None = None) -> float:
    """The smallest exponent in [0, 1] whose mix keeps to ``max_passes`` and ``entropy``.

    ``sources`` has a row (source, tokens) for each source. ``max_passes`` limits how many
    times the most repeated source is read for one time of the least repeated. With
    ``entropy`` (in nats) the mix is no flatter than that either. Both measures fall as the
    exponent rises, so every pass over the sources cuts the range to a sixteenth. Without
    sources the exponent is 1.
    """
    total = sources.agg(F.sum("tokens")).first()[0]
    log_share = F.log(F.col("tokens") / F.lit(total))
    scaled, repeats = F.col("exponent") * log_share, (F.col("exponent") - 1) * log_share
    z = F.sum(F.exp(scaled))
    fits = F.exp(F.max(repeats) - F.min(repeats)) <= max_passes * (1 + 1e-9)
    if entropy is not None:
        fits &= F.log(z) - F.sum(F.exp(scaled) * scaled) / z <= entropy + 1e-9
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        steps = [low + (high - low) * k / 2**HALVINGS for k in range(2**HALVINGS + 1)]
        tried = sources.withColumn("exponent", F.explode(F.array(*map(F.lit, steps))))
        best = tried.groupBy("exponent").agg(fits.alias("fits")).where("fits").agg(F.min("exponent")).first()[0]
        if best is None or best == low:
            return 1.0 if best is None else low
        low, high = steps[steps.index(best) - 1], best
    return high


def _uniform(*keys: Column) -> Column:
    """A number in [0, 1) drawn by hashing the keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def _last_pass_ends(draws: DataFrame, plan: DataFrame) -> DataFrame:
    """(source, end): the draw at which the last, partial pass of each source stops.

    Sums over blocks find the block in which the budget runs out, and only that block is
    read document by document.
    """
    of_source = draws.join(plan.select(F.col("source").alias("of"), "partial"), F.col("source").eqNullSafe(F.col("of")))
    in_blocks = of_source.withColumn("block", F.floor(F.col("draw") * BLOCKS)).drop("of")
    blocks = in_blocks.groupBy("source", "block").agg(F.sum("tokens").alias("sum"), F.first("partial").alias("room"))
    before = F.sum("sum").over(Window.partitionBy("source").orderBy("block")) - F.col("sum")
    blocks = blocks.withColumn("room", F.col("room") - before).where((F.col("room") >= 0) & (F.col("room") < F.col("sum")))
    last = stored(blocks.select(F.col("source").alias("of"), F.col("block").alias("at"), "room"), "last-blocks")
    inside = in_blocks.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    upto = F.sum("tokens").over(Window.partitionBy("source").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0))
    return inside.withColumn("upto", upto).where(F.col("upto") > F.col("room")).groupBy("source").agg(F.min("draw").alias("end"))


def mixed(
    docs: DataFrame,
    source_col: str = "source",
    text_col: str = "text",
    id_col: str = "doc_id",
    max_passes: float = MAX_PASSES,
    entropy: float | None = None,
    token_budget: int | None = None,
) -> DataFrame:
    """``docs`` with their places in a training run that reads sources by target weights.

    Adds ``weight``, the share of the document's source in the mix, and ``places``, a
    number from 0 to 1 for each time the document is read; the run reads documents in the
    order of their places. Every source is cut into 1,024 random blocks, each pass over it
    reads the blocks in a new order, and the last pass stops where its share of the token
    budget ends. Passes are spread over the run, so the mix is the same at any time.

    By default the budget is the smallest that reads every document. With a smaller
    ``token_budget``, documents beyond the share of their source have no places but are
    still returned. Tokens are words. Null and empty texts count as one token, rows without
    a source form a source of their own, and rows repeated with the same id and text share
    their places. Documents of a block get the same place and are read in any order. Columns
    ``weight`` and ``places`` that ``docs`` already has are replaced.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+"))
    draw = _uniform(F.col(id_col), F.col(text_col))
    draws = docs.select(F.col(source_col).alias("source"), F.greatest(words, F.lit(1)).cast("long").alias("tokens"), draw.alias("draw"))
    draws = stored(draws, "draws")
    sources = stored(draws.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    power = F.pow(F.col("tokens").cast("double"), F.lit(mixing_exponent(sources, max_passes, entropy)))
    z, most = sources.agg(F.sum(power), F.max(F.col("tokens") / power)).first()
    weight = power / F.lit(z)
    budget = F.lit(z) * F.lit(most) if token_budget is None else F.lit(float(token_budget))
    plan = sources.select("source", "tokens", weight.alias("weight"), F.round(budget * weight / F.col("tokens"), 9).alias("passes"))
    plan = stored(plan.withColumn("partial", F.col("tokens") * (F.col("passes") % 1)), "passes")
    ends = _last_pass_ends(draws, plan).withColumnRenamed("source", "of")
    plan = plan.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "weight", "passes", F.coalesce("end", F.lit(0.0)).alias("end"))
    plan = stored(plan, "mixing-plan")

    rows = docs.select(F.struct("*").alias("row"), draw.alias("draw")).join(plan, F.col("row")[source_col].eqNullSafe(F.col("source")))
    times = F.floor("passes") + (F.col("draw") < F.col("end")).cast("int")

    def place(k: Column) -> Column:
        order = _uniform(k, F.col("source"), F.floor(F.col("draw") * BLOCKS))
        return (k + order * F.least(F.lit(1.0), F.col("passes") - k)) / F.col("passes")

    places = F.when(times > 0, F.transform(F.sequence(F.lit(0).cast("long"), times - 1), place))
    places = F.coalesce(places, F.array().cast("array<double>"))
    rest = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("weight", "places")]
    return rows.select(*rest, "weight", places.alias("places"))
