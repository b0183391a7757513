"""Jobs that compute price series and market statistics from cleaned ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.common import listings, read_tick_history
from tickloom.operators import comovement, prices, quotes, trade_flow
from tickloom.operators.best_quotes import best_quotes
from tickloom.operators.kpis import rolled_up_kpis


def kpi_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Roll up the one-minute KPIs to five-minute, hourly and daily grain.

    Intended for dashboard ranges too long to plot by the minute. Means are computed over ticks, not per-minute means.
    """
    return rolled_up_kpis(read_tick_history(spark, archive))


def ohlc_bars(spark: SparkSession, archive: str) -> DataFrame:
    """Build one-minute OHLC bars per symbol.

    Timestamp ties are broken by sequence number and ID, so open and close are deterministic.
    """
    return prices.build_candlesticks(read_tick_history(spark, archive))


def gap_filled_prices(spark: SparkSession, archive: str) -> DataFrame:
    """Resample each symbol's prices to five-minute windows and forward-fill gaps.

    Charts and joins need a price in every window. Filled windows are flagged, and prices are not filled across days.
    """
    return prices.resample_prices(read_tick_history(spark, archive))


def running_vwap(spark: SparkSession, archive: str) -> DataFrame:
    """Return each trade with its symbol's cumulative intraday volume and VWAP.

    Running VWAP is the usual benchmark for a trade's execution price.
    """
    return prices.vwap_so_far(read_tick_history(spark, archive))


def smoothed_price(spark: SparkSession, archive: str) -> DataFrame:
    """Return each symbol's one-minute VWAP with fast and slow exponential moving averages.

    The EMAs span 12 and 26 minutes with trades; a crossover signals a trend reversal.
    """
    return prices.compute_ema_trends(read_tick_history(spark, archive))


def realized_volatility(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from one-minute closing prices.

    Ticks with a price-jump hint are excluded, since a single one would outweigh a full day of real moves.
    """
    return prices.compute_daily_volatility(read_tick_history(spark, archive))


def top_movers(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top five gainers and losers for each hour.

    Price change is measured from the hour's first trade to its last, excluding ticks with a price-jump hint.
    """
    return prices.rank_hourly_movers(read_tick_history(spark, archive))


def exchange_share(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each exchange's share of daily trading per symbol.

    A sudden drop in share often indicates a feed outage at that venue.
    """
    return prices.compute_venue_shares(read_tick_history(spark, archive))


def best_quote(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each trade with the prevailing best bid and ask across exchanges.

    Quotes are valid for at most one minute. Trades outside the best quote are flagged for review.
    """
    return best_quotes(read_tick_history(spark, archive))


def time_weighted_spread(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each symbol's hourly spread, weighted by quote duration.

    An unweighted mean is dominated by bursts; time weighting gives the expected spread at a random point in time.
    """
    return quotes.compute_hourly_weighted_spread(read_tick_history(spark, archive))


def execution_costs(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the effective spread and its permanent price impact component per exchange.

    The remainder is the realized spread, which liquidity providers earn over a five-minute horizon.
    """
    return quotes.compute_trading_costs(read_tick_history(spark, archive))


def market_index(spark: SparkSession, archive: str) -> DataFrame:
    """Compute a one-minute index per asset class, with counts of constituents above and below their base price.

    All listed constituents are equally weighted, so the counts distinguish broad moves from those of a few symbols.
    """
    return prices.compute_asset_class_indices(
        read_tick_history(spark, archive), listings(spark, archive)
    )


def order_flow(spark: SparkSession, archive: str) -> DataFrame:
    """Compute buyer- and seller-initiated volume per symbol and minute.

    A sustained imbalance distinguishes a move driven by buying or selling pressure from an outlier trade.
    """
    return trade_flow.compute_signed_volumes(read_tick_history(spark, archive))


def volume_bars(spark: SparkSession, archive: str) -> DataFrame:
    """Build 50 equal-volume OHLC bars per symbol and day.

    Unlike time bars, volume bars give higher resolution to heavy trading at the open and close. A trade that
    spans several bars is split across them.
    """
    return trade_flow.build_volume_bars(read_tick_history(spark, archive))


def intraday_drawdown(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the maximum drawdown from the running high per symbol and day.

    This captures crashes that recover within the day, which open and close prices do not show.
    """
    return trade_flow.compute_max_drawdowns(read_tick_history(spark, archive))


def symbol_correlation(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the pairwise correlation of five-minute returns between symbols.

    Returns one row per pair with at least three overlapping observations.
    """
    return comovement.compute_correlations(
        comovement.compute_pair_sums(
            comovement.compute_bar_returns(read_tick_history(spark, archive))
        )
    )


def comovement_groups(spark: SparkSession, archive: str) -> DataFrame:
    """Group symbols into connected components linked by strong correlations.

    Alerts within a group tend to share a root cause. A symbol with no strong correlations forms its own group.
    """
    return comovement.find_correlated_groups(read_tick_history(spark, archive))


def symbol_beta(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each symbol's beta against the rest of the market.

    The regression separates idiosyncratic moves from market-wide moves.
    """
    return comovement.compute_market_betas(
        comovement.compute_bar_returns(read_tick_history(spark, archive))
    )
