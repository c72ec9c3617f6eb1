"""Which stocks move alike: correlations of daily returns, for all pairs, as blocked matrix products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import checkpointed

#: Symbols in a block: a block of 20 years' returns takes about 40 MB.
BLOCK = 1024
#: Shorter common histories say little.
LEAST_DAYS = 252


def correlated_stocks(staged: DataFrame, top: int = 10, least_days: int = LEAST_DAYS) -> DataFrame:
    """For each symbol the ``top`` others with the highest correlation of daily returns.

    A pair's correlation is taken over the dates on which both have a return;
    pairs with fewer than ``least_days`` of them, or where one side never moves,
    are left out. Symbols are dealt into blocks, and each pair of blocks is one
    task: a few matrix products give the sums of all its pairs at once, and only
    the best partners of each symbol leave it. Blocks are stored once, and the
    tasks read them from there, so what is shuffled and written grows with the
    bars and not with the pairs of blocks.
    """
    # Nested functions reach executors that do not have this package.
    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """A block's returns around each symbol's mean as one matrix of days and symbols, NaN where there is none."""
        column, names = pd.factorize(group["symbol"], sort=True)
        days, row = np.unique(group["day"].to_numpy(), return_inverse=True)
        returns = np.full((len(days), len(names)), np.nan)
        returns[row, column] = group["r"].to_numpy()
        # Returns around their mean keep the sums of a pair precise.
        returns -= np.nanmean(returns, axis=0)
        return pd.DataFrame({"block": [key[0]], "names": [list(names)], "days": [days.astype(np.int32).tobytes()], "returns": [returns.tobytes()]})

    def correlations(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Correlation and number of common days of each column of ``x`` with each of ``y``; -inf where a pair does not count."""
        in_x, in_y = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
        x, y = np.nan_to_num(x), np.nan_to_num(y)
        n = in_x.T @ in_y
        sum_x, sum_y = x.T @ in_y, in_x.T @ y
        square_x, square_y = (x * x).T @ in_y, in_x.T @ (y * y)
        with np.errstate(invalid="ignore", divide="ignore"):
            spread_x, spread_y = square_x - sum_x**2 / n, square_y - sum_y**2 / n
            moves = (spread_x > 1e-12 * square_x) & (spread_y > 1e-12 * square_y)
            found = np.where(moves & (n >= least_days), (x.T @ y - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y), -np.inf)
        return found, n

    blocks = max(1, -(-staged.select("symbol").distinct().count() // BLOCK))
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    close = F.col("close").cast("double")
    # Dealt out once, by block, for the returns and for the matrices.
    dealt = staged.select(block.alias("block"), "date", "symbol", "close").repartition("block")
    before = F.lag(close).over(Window.partitionBy("block", "symbol").orderBy("date"))
    change = dealt.select("block", F.unix_date("date").alias("day"), "symbol", (close / before - 1).alias("r")).where("r is not null")
    packed = change.groupBy("block").applyInPandas(pack, "block int, names array<string>, days binary, returns binary")
    # One block in each partition, so that a task of the join holds two.
    stored = checkpointed(packed.repartitionById(blocks, "block"))
    left, right = (stored.select([F.col(c).alias(f"{side}_{c}") for c in stored.columns]) for side in ("left", "right"))
    pairs = left.join(right.hint("shuffle_replicate_nl"), F.col("left_block") <= F.col("right_block"))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in (row for batch in batches for row in batch.itertuples()):
            left_days, right_days = np.frombuffer(pair.left_days, np.int32), np.frombuffer(pair.right_days, np.int32)
            _, in_left, in_right = np.intersect1d(left_days, right_days, assume_unique=True, return_indices=True)
            x = np.frombuffer(pair.left_returns).reshape(len(left_days), -1)[in_left]
            y = np.frombuffer(pair.right_returns).reshape(len(right_days), -1)[in_right]
            found, n = correlations(x, y)
            same = pair.left_block == pair.right_block
            if same:
                np.fill_diagonal(found, -np.inf)
            sides = [(pair.left_names, pair.right_names, found, n), (pair.right_names, pair.left_names, found.T, n.T)]
            for names, others, values, common in sides[: 1 if same else 2]:
                order = np.argsort(-values, axis=1, kind="stable")[:, :top]
                out = pd.DataFrame({
                    "symbol": np.repeat(names, order.shape[1]), "other_symbol": np.asarray(others)[order].ravel(),
                    "correlation": np.take_along_axis(values, order, 1).ravel(), "days": np.take_along_axis(common, order, 1).ravel().astype(np.int64),
                })
                yield out[np.isfinite(out["correlation"])]

    partners = pairs.mapInPandas(best, "symbol string, other_symbol string, correlation double, days long")
    place = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("correlation").desc(), "other_symbol"))
    return partners.withColumn("position", place).where(F.col("position") <= top).select("symbol", "position", "other_symbol", "correlation", "days")
