"""Mix sources of documents to target weights.

A source's weight is its share of all tokens raised to an exponent. At 1 the
mixture is what the corpus holds, at 0 all sources weigh the same. The exponent
is found by bisection, as the one that gives a wanted entropy of the weights,
or the flattest mixture that repeats no source more often than allowed.

The weights are then realised exactly enough to train on: each source's
documents are dealt into blocks, the blocks are visited in a new random order on
every pass over the source, and visits go on until the source's budget of
tokens is used up. The block that crosses the budget is taken in part.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentflow.sources.shared import stored

WORDS = r"[^\x20\x09-\x0D]+"
#: Most passes over a source, on average over its tokens.
MAX_REPEATS = 2.0
BLOCK_TOKENS = 10_000_000
FEWEST_BLOCKS = 16
SEED = 17


def find_exponent(shares: DataFrame, max_repeats: float, entropy: float | None) -> float:
    """Exponent from 0 to 1 that meets the entropy (in nats), or else the repetition limit.

    ``shares`` has one row for each source, in the column ``share``. Sixteen
    exponents are tried in one pass, so each pass narrows the range 17-fold.
    """
    low, high = 0.0, 1.0
    while high - low > 1e-6:
        tries = [low + (high - low) * i / 17 for i in range(1, 17)]
        sums = shares.agg(
            F.min("share").alias("least"),
            F.max("share").alias("most"),
            *(F.sum(F.pow("share", F.lit(t))).alias(f"z{i}") for i, t in enumerate(tries)),
            *(F.sum(F.pow("share", F.lit(t)) * F.log("share")).alias(f"l{i}") for i, t in enumerate(tries)),
        ).first()
        if sums["least"] is None:
            return 1.0

        def too_flat(i: int) -> bool:
            if entropy is None:
                return (sums["least"] / sums["most"]) ** (tries[i] - 1) > max_repeats
            return math.log(sums[f"z{i}"]) - tries[i] * sums[f"l{i}"] / sums[f"z{i}"] > entropy

        flat = sum(too_flat(i) for i in range(len(tries)))
        low, high = ([low, *tries, high][flat], [low, *tries, high][flat + 1])
    return high


def mix_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    max_repeats: float = MAX_REPEATS,
    entropy: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """``row`` (all columns of a document), ``pass``, ``place`` and ``weight`` for each time a document is used.

    The total is the least at which every source can be used whole, so no
    document is lost: the source with the smallest weight for its size is passed
    over once, others up to ``max_repeats`` times. ``place`` runs from 0 to 1;
    rows sorted by it follow the weights throughout. Tokens are counted as words
    plus one for the end of the document, so empty and null texts count too. Null
    sources are one source, the same as the empty name. Rows that repeat id and
    text are dealt alike.
    """
    source = F.coalesce(F.col(source_column).cast("string"), F.lit(""))
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    deal = F.xxhash64(F.lit(SEED), F.col(id_column), text)
    sizes = stored(
        documents.select(source.alias("source"), deal.alias("deal"), (F.regexp_count(text, F.lit(WORDS)) + 1).alias("tokens")),
        "mixing",
    )
    totals = sizes.groupBy("source").agg(F.sum("tokens").alias("total"))
    most, everything = totals.agg(F.max("total"), F.sum("total")).first()
    shares = stored(totals.withColumn("share", F.col("total") / F.lit(everything or 1)), "mixing")
    exponent = find_exponent(shares, max_repeats, entropy)
    weight = F.pow("share", F.lit(exponent))
    norm, needed = shares.agg(F.sum(weight), F.max(F.col("total") / weight)).first()
    budgets = shares.select(
        "source", "total", (weight / F.lit(norm or 1.0)).alias("weight"), (weight * F.lit(needed or 0.0)).alias("budget")
    )

    blocks = max(FEWEST_BLOCKS, math.ceil((most or 0) / block_tokens))

    def block(dealt: Column) -> Column:
        return F.pmod(dealt, F.lit(blocks))

    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64(F.lit(SEED), "pass", "source", "block"), "block")
    passes = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("budget") / F.col("total") - 1e-9).cast("int") - 1))
    visits = (
        sizes.groupBy("source", block(F.col("deal")).alias("block"))
        .agg(F.sum("tokens").alias("tokens"))
        .join(budgets, "source")
        .withColumn("pass", F.explode(passes))
        .withColumn("before", F.col("pass") * F.col("total") + F.sum("tokens").over(order) - F.col("tokens"))
        .select(
            "source",
            "block",
            "pass",
            "weight",
            (F.col("before") / F.col("budget")).alias("place"),
            ((F.col("budget") - F.col("before")) / F.col("tokens") + 1e-9).alias("part"),
        )
        .where("part > 0")
    )
    # the upper 53 bits of a second hash: a fraction that doesn't depend on the block
    fraction = F.shiftrightunsigned(F.xxhash64("deal"), 11) / F.lit(float(1 << 53))
    columns = documents.columns
    return (
        documents.select(
            source.alias("source"), deal.alias("deal"), block(deal).alias("block"),
            F.struct(*(documents[c] for c in columns)).alias("row"),
        )
        .join(visits, ["source", "block"])
        .where((F.col("part") >= 1) | (fraction < F.col("part")))
        .select("row", "pass", "place", "weight")
    )
