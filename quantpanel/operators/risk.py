"""Return panel and covariance estimates.

The panel stays long, ``(bar_time, symbol, ret)``; no pivot.  Forward fill
is done without a dates-by-symbols grid: each bar opens an interval of panel
positions that lasts until the symbol's next bar, and the interval is
exploded into exactly the positions it covers.  The panel date list is
bounded by the calendar, so numbering it in one ordered window is cheap.

Covariances are a block matrix product of one return vector per symbol.  The Ledoit-Wolf intensity needs only three sums
(a trace, a Frobenius norm and a fourth moment), computed without the pair
table, so a portfolio's covariance can be restricted to its selected assets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantpanel.operators.joins import broadcast_if_bounded
from quantpanel.session import materialize, ship_package

BLOCK_SYMBOLS = 1000  # symbols in a block of the covariance, so a million pairs in a task


def return_panel(bars: DataFrame, lookback: int = 252, exclude: str | None = "IDX",
                 forward_fill: bool = True) -> DataFrame:
    """Aligned simple returns of recently traded symbols over the last
    ``lookback`` panel dates, complete dates only.

    A close <= 0 counts as missing.  With ``forward_fill`` each symbol's close
    carries forward to later panel dates without a bar.  Symbols need a bar
    among the last ``lookback + 1`` dates.  Dates where any kept symbol lacks
    a return are dropped, and fewer than two remaining dates give no rows.
    """
    src = bars if exclude is None else bars.filter(F.col("symbol") != exclude)
    dates = src.select("bar_time").distinct()
    ordered = dates.select("bar_time", (F.row_number().over(Window.orderBy("bar_time")) - 1)
                           .alias("pos"))
    n = dates.select(F.count("*")).scalar()
    first_pos = n - F.lit(lookback + 1)
    priced = (src.filter(F.col("close") > 0).select("symbol", "bar_time", "close")
              .join(ordered, "bar_time", "inner"))
    nxt = F.lead("pos").over(Window.partitionBy("symbol").orderBy("pos"))
    if forward_fill:
        end = F.coalesce(nxt - 1, n - 1)
    else:
        end = F.col("pos")
    spans = (priced.select("symbol", "pos", "close", end.alias("_end"))
             .filter(F.col("_end") >= first_pos))
    grid = spans.select(
        "symbol", "close",
        F.explode(F.sequence(F.greatest(F.col("pos"), first_pos), F.col("_end"))).alias("pos"))
    prev = Window.partitionBy("symbol").orderBy("pos")
    rets = grid.select(
        "symbol", "pos",
        F.when(F.lag("pos").over(prev) == F.col("pos") - 1,
               F.col("close") / F.lag("close").over(prev) - F.lit(1.0)).alias("ret"))
    recent = priced.filter(F.col("pos") >= first_pos).select("symbol").distinct()
    window_rets = (rets.filter(F.col("pos") >= first_pos + 1)
                   .join(recent, "symbol", "left_semi"))
    n_symbols = recent.select(F.count("*")).scalar()
    complete = (window_rets.groupBy("pos").agg(F.count("ret").alias("_k"))
                .filter(F.col("_k") == n_symbols).select("pos"))
    n_complete = complete.select(F.count("*")).scalar()
    kept = window_rets.join(complete, "pos", "left_semi").filter(n_complete >= 2)
    return kept.join(ordered, "pos", "inner").select("bar_time", "symbol", "ret")


def return_vectors(panel: DataFrame) -> DataFrame:
    """``(symbol, x)``: each symbol's returns minus their mean, in order of date.

    The panel has every kept symbol on every date, so all vectors are equally long,
    at most the lookback.
    """
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("bar_time", "ret"))), lambda r: r["ret"])
    return (panel.groupBy("symbol").agg(ordered.alias("r"), F.avg("ret").alias("mean"))
            .select("symbol", F.transform("r", lambda r: r - F.col("mean")).alias("x")))


def matrix_of(vectors: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix, which may have none."""
    width = len(vectors[0]) if len(vectors) else 0
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def gram(vectors: DataFrame, block: int = BLOCK_SYMBOLS) -> DataFrame:
    """``(symbol_i, symbol_j, g)`` with ``g = sum_t x_ti * x_tj`` over dates.

    A block matrix product: symbols are dealt into blocks, and each pair of blocks is
    multiplied by one task.  A vector is sent once for every block; no row is made for a
    pair of symbols before its sum is known.
    """
    ship_package(vectors.sparkSession)
    n_blocks = max(1, -(-vectors.count() // block))
    own, every = F.pmod(F.xxhash64("symbol"), F.lit(n_blocks)), F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast("array<long>")
    rows = vectors.select("symbol", "x", F.lit(True).alias("is_row"), own.alias("i"), F.explode(every).alias("j"))
    columns = vectors.select("symbol", "x", F.lit(False).alias("is_row"), F.explode(every).alias("i"), own.alias("j"))

    def product(part: pa.Table) -> pa.Table:
        is_row = part["is_row"]
        rows, columns = part.filter(is_row), part.filter(pc.invert(is_row))
        g = matrix_of(rows["x"].combine_chunks()) @ matrix_of(columns["x"].combine_chunks()).T
        i, j = np.indices(g.shape).reshape(2, -1)
        return pa.table({"symbol_i": rows["symbol"].take(pa.array(i)), "symbol_j": columns["symbol"].take(pa.array(j)),
                         "g": g.ravel()})

    return rows.union(columns.select(rows.columns)).groupBy("i", "j").applyInArrow(
        product, "symbol_i string, symbol_j string, g double")


def sample_cov_shrunk_offdiag(panel: DataFrame, factor: float = 0.9) -> DataFrame:
    """Sample covariance (divisor n - 1) with off-diagonal entries scaled."""
    n = panel.select(F.countDistinct("bar_time")).scalar()
    g = gram(return_vectors(panel))
    cov = F.col("g") / (n - F.lit(1))
    return g.select("symbol_i", "symbol_j",
                    F.when(F.col("symbol_i") == F.col("symbol_j"), cov)
                    .otherwise(cov * F.lit(factor)).alias("cov"))


def shrinkage_terms(vectors: DataFrame) -> tuple[int, int, float, float, float]:
    """``(n, p, trace, frob, fourth)`` of the return vectors.

    ``trace = tr(S)`` and ``frob = |S|_F^2`` for ``S = X'X / n``, and
    ``fourth = sum_t |x_t|^4``.  None needs the symbol pairs: as ``|X'X|_F = |XX'|_F``,
    all follow from the dates-by-dates product ``XX'``.  Every task sums it over its own
    symbols, so what is shuffled depends on the lookback and not on the universe.
    """
    ship_package(vectors.sparkSession)

    def products(batches):
        total, symbols = 0.0, 0
        for batch in batches:
            x = matrix_of(batch.column(0))
            total, symbols = total + x.T @ x, symbols + len(x)
        if symbols:
            t, u = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(t), pa.array(u), pa.array(total.ravel()), pa.array(np.where((t == 0) & (u == 0), symbols, 0))],
                ["t", "u", "h", "p"])

    sums = (vectors.select("x").mapInArrow(products, "t long, u long, h double, p long")
            .groupBy("t", "u").agg(F.sum("h").alias("h"), F.sum("p").alias("p")))
    same = F.when(F.col("t") == F.col("u"), F.col("h"))
    n, p, trace, frob, fourth = sums.agg(
        F.count(same), F.sum("p"), F.sum(same), F.sum(F.col("h") * F.col("h")), F.sum(same * same)).first()
    return (n, p, trace / n, frob / (n * n), fourth) if n else (0, 0, 0.0, 0.0, 0.0)


def ledoit_wolf(panel: DataFrame, restrict_to: DataFrame | None = None) -> DataFrame:
    """Covariance shrunk toward a scaled identity with the Ledoit-Wolf (2004)
    intensity: ``(1 - s) S + s m I`` with ``S = X'X / n``.

    The intensity always uses the whole panel.  With ``restrict_to`` (a
    ``symbol`` column of a bounded selection, such as a top-k of assets) only
    the pairs of those symbols are produced, so the pair table stays at
    ``k^2`` rows instead of growing with the square of the universe.
    """
    x = materialize(return_vectors(panel))
    n, p, trace, frob, fourth = shrinkage_terms(x)
    m = trace / p if p else 0.0
    d2 = frob / p - m * m if p else 0.0
    b2 = min(d2, (fourth / n - frob) / (n * p)) if n and p else 0.0
    shrink = 0.0 if b2 == 0 or d2 == 0 else b2 / d2
    if restrict_to is not None:
        # A selection such as a top-k of assets is broadcast into the
        # semi-join that prunes the panel before pairing.
        chosen = broadcast_if_bounded(restrict_to.select("symbol").distinct(), 10_000)
        x = x.join(chosen, "symbol", "left_semi")
    s_ij = F.col("g") / F.lit(float(max(n, 1)))
    eye = F.when(F.col("symbol_i") == F.col("symbol_j"), F.lit(shrink * m)).otherwise(F.lit(0.0))
    return gram(x).select("symbol_i", "symbol_j",
                          ((F.lit(1.0 - shrink)) * s_ij + eye).alias("cov"))
