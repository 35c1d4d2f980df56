"""Ticker directory and watchlist resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.columns import pad_cik, trim_space


def ticker_directory(company_tickers: DataFrame) -> DataFrame:
    """One company id per upper-cased ticker; when a ticker repeats, the later entry wins.

    Entry order is ``entry_key`` read as a number. ``max_by`` aggregates partially on the
    map side, so a repeated ticker never gathers its rows in one task.
    """
    entries = company_tickers.select(
        F.upper("ticker").alias("ticker"),
        pad_cik("cik_str").alias("cik"),
        F.col("entry_key").try_cast("decimal(38,0)").alias("entry_order"),
        F.col("entry_key").alias("entry_key"),
    )
    return (
        entries.filter(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.max_by("cik", F.struct("entry_order", "entry_key")).alias("cik"))
    )


def watchlist_items(watchlist: DataFrame) -> DataFrame:
    """Every comma-separated item of every request: request_id, 1-based position, ticker.

    Items are trimmed of spaces, tabs and line breaks and upper-cased; empty items keep
    their place in the numbering.
    """
    items = watchlist.select(
        "request_id", F.posexplode(F.split(F.col("tickers"), ",", -1)).alias("pos", "item")
    )
    return items.select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.upper(trim_space("item")).alias("ticker"),
    )


def resolve_watchlist(watchlist: DataFrame, directory: DataFrame) -> DataFrame:
    """Each known ticker of each request with its company id; unknown and empty items drop.

    The directory has one row per ticker, so the join never multiplies items; it is small
    next to the requests and adaptive execution broadcasts it when its size allows.
    """
    return watchlist_items(watchlist).join(directory, "ticker", "inner").select(
        "request_id", "position", "ticker", "cik"
    )


def unknown_watchlist_tickers(watchlist: DataFrame, directory: DataFrame) -> DataFrame:
    """Non-empty watchlist items that name no ticker of the directory."""
    items = watchlist_items(watchlist).filter(F.col("ticker") != "")
    return items.join(directory.select("ticker"), "ticker", "left_anti").select(
        "request_id", "position", "ticker"
    )


def requested_companies(resolved: DataFrame) -> DataFrame:
    """Distinct (ticker, cik) pairs over all requests: the companies the ingest fetches."""
    return resolved.select("ticker", "cik").distinct()
