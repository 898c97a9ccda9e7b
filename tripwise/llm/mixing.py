"""Mixes sources, languages and topics to target shares of tokens.

Iterative proportional fitting ("raking") finds one weight per cell (source, language, topic)
under which every margin has its target share; documents are then sampled with probabilities
proportional to those weights.  No document can be kept more than once, which bounds the weights:
the sample is made smaller where it could not meet its targets otherwise.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.tables import Scratch
from tripwise.sources.tables import read_table

MARGINS = ("source", "lang", "topic")
# A category with share s of all tokens gets a share proportional to s ** TEMPER.
TEMPER = 0.7
KEEP_SHARE = 0.6
TOLERANCE = 0.005
MAX_SWEEPS = 50
# How closely the largest sample that meets all targets is searched for.
SHARE_STEP = 0.001
# Cell tables up to this many rows are sent to every task.
BROADCAST_CELLS = 100_000


def token_count(text: Column) -> Column:
    """Pieces of a text between spaces; 0 for NULL and empty texts."""
    text = F.coalesce(text, F.lit(""))
    spaces = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    return F.when(text == "", 0).otherwise(spaces + 1).cast("long")


def layout_topic(text: Column) -> Column:
    """A coarse topic by what a text contains: contact details, tables, markup or plain prose."""
    return (F.when(text.contains("@"), "contact").when(text.contains(" | "), "table")
            .when(text.contains("***") | text.contains("!!"), "noise").otherwise("prose"))


def tempered_targets(cells: DataFrame, temper: float = TEMPER) -> dict[str, DataFrame]:
    """(value, target) per margin: token shares raised to ``temper`` and scaled to sum to 1."""
    targets = {}
    for margin in MARGINS:
        sums = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens")).where("tokens > 0").select(
            F.col(margin).alias("value"), F.pow("tokens", F.lit(temper)).alias("part"))
        whole = sums.agg(F.sum("part").alias("whole"))
        targets[margin] = sums.join(F.broadcast(whole)).select("value", (F.col("part") / F.col("whole")).alias("target"))
    return targets


def rake(cells: DataFrame, targets: dict[str, DataFrame], scratch: Scratch, keep_share: float = 0.0) -> DataFrame:
    """``cells`` (margins, tokens) with ``weight``: under it, each margin meets its targets.

    No weight is so large that a cell would have to give more tokens than it has in a sample of
    ``keep_share`` of all tokens.  Where the targets rule that out, the weights suit the largest
    smaller sample that meets them.

    Sweeps end when no category is further than ``TOLERANCE`` from its target, or after
    ``MAX_SWEEPS``; targets that contradict each other are met as closely as without a bound.
    Categories without a target, and those whose target is 0, get weight 0.  The cells are
    fitted in the driver's memory, at some 100 bytes each.
    """
    table = cells.select(*MARGINS, "tokens").toArrow()
    tokens = table["tokens"].to_numpy().astype(float)
    total, margins = tokens.sum(), []
    for margin in MARGINS:
        codes = table[margin].combine_chunks().dictionary_encode("encode")
        wanted = {row["value"]: row["target"] for row in targets[margin].collect()}
        margins.append((codes.indices.to_numpy(),
                        np.array([wanted.get(value) or 0.0 for value in codes.dictionary.to_pylist()])))
    weight, reached = _fit(tokens, margins, np.inf)
    most = weight[tokens > 0].max(initial=0.0)
    if most * keep_share * total > 1:
        low, high, share = 1 / (most * total), keep_share, keep_share
        while high - low > SHARE_STEP:
            bounded, off = _fit(tokens, margins, 1 / (share * total))
            if off <= max(TOLERANCE, reached):
                weight, low = bounded, share
            else:
                high = share
            share = (low + high) / 2
    fitted = table.append_column("weight", pa.array(weight, pa.float64()))
    return scratch.store(cells.sparkSession.createDataFrame(fitted), "cells")


def _fit(tokens: np.ndarray, margins: list[tuple[np.ndarray, np.ndarray]], most: float) -> tuple[np.ndarray, float]:
    """Weights up to ``most`` that meet the margins (category of each cell, targets), and how far off they are.

    Every category has a factor; a cell's weight is the product of its three, cut at ``most``.
    """
    free = np.ones(len(tokens))
    for sweep in range(MAX_SWEEPS + 1):
        weight = np.minimum(free, most)
        off = max((np.abs(np.bincount(of, tokens * weight, len(target))[target > 0] / target[target > 0] - 1)
                   .max(initial=0.0) for of, target in margins), default=0.0)
        if (sweep and off <= TOLERANCE) or sweep == MAX_SWEEPS:
            return weight, off
        for of, target in margins:
            factor = np.zeros(len(target))
            while True:
                full = free * factor[of] >= most
                taken = np.bincount(of, tokens * full, len(target)) * (most if full.any() else 0)
                rest = np.bincount(of, tokens * free * ~full, len(target))
                wanted = np.divide(target - taken, rest, out=factor.copy(), where=rest > 0)
                if not (wanted > factor * (1 + 1e-9)).any():
                    break
                factor = np.maximum(factor, wanted)
            free = free * factor[of]


def keep_probabilities(fitted: DataFrame, keep_share: float) -> DataFrame:
    """``fitted`` with ``probability`` = min(1, scale * weight), so that ``keep_share`` of tokens is expected.

    Cells that reach 1 cannot give more; the scale is raised for the rest until it holds.
    """
    scale, spare = 0.0, None
    while spare is None or spare > 1e-9:
        full = F.col("weight") * scale >= 1
        total, taken, rest = fitted.agg(
            F.sum("tokens"), F.sum(F.when(full, F.col("tokens"))),
            F.sum(F.when(~full, F.col("tokens") * F.col("weight")))).first()
        if not rest:
            break
        wanted = max(0.0, (total * keep_share - (taken or 0)) / rest)
        spare, scale = (wanted - scale) / max(wanted, 1e-300), max(scale, wanted)
    return fitted.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * scale))


def mix_documents(documents: DataFrame, topic: Column, temper: float = TEMPER,
                  keep_share: float = KEEP_SHARE, seed: int = 1) -> DataFrame:
    """A sample of ``documents`` whose tokens have the target shares of sources, languages and topics.

    It is expected to hold ``keep_share`` of all tokens, or as many as the targets allow if a
    category has too few tokens for that.

    Returns the documents kept: ``document`` (the row as it came), ``topic``, ``weight`` (of its
    cell, relative to plain sampling) and ``probability`` of having been kept.  The draw depends
    on ``seed``, ``doc_id`` and text only; repeated rows share their fate.  A NULL source,
    language or topic is a category like any other.  Texts without tokens do not count towards
    any share and are kept with their cell's probability, or left out where a cell has none.
    """
    scratch = Scratch(documents.sparkSession, "mixing")
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"),
                            topic.alias("topic"))
    rows = rows.withColumns({"source": F.col("document.source"), "lang": F.col("document.lang")})
    cells = scratch.store(rows.groupBy(*MARGINS).agg(F.sum(token_count(F.col("document.text"))).alias("tokens")),
                          "token-counts")
    raked = rake(cells, tempered_targets(cells, temper), scratch, keep_share)
    total, most = raked.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.max(F.when(F.col("tokens") > 0, F.col("weight")))).first()
    if most:
        keep_share = min(keep_share, 1 / (most * total))
    fitted = scratch.store(keep_probabilities(raked, keep_share), "probabilities")
    known = fitted.select(*[F.col(m).alias(f"cell_{m}") for m in MARGINS],
                          (F.col("weight") * total).alias("weight"), "probability")
    if known.count() <= BROADCAST_CELLS:
        known = F.broadcast(known)
    same_cell = reduce(lambda a, b: a & b, [F.col(m).eqNullSafe(F.col(f"cell_{m}")) for m in MARGINS])
    draw = F.shiftrightunsigned(F.xxhash64("document.doc_id", "document.text", F.lit(seed)), 11) / float(1 << 53)
    return rows.join(known, same_cell).where(draw < F.col("probability")).select(
        "document", "topic", "weight", "probability")


def mixed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rebalanced sample of the ``documents`` table, with the weights behind it."""
    mixed = mix_documents(read_table(spark, data_dir, "documents"), layout_topic(F.col("text")))
    return mixed.select("document.doc_id", "document.source", "document.lang", "topic", "weight", "probability")
