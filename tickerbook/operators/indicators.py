"""Technical indicators over the daily price table, for every symbol at once.

Rolling measures (SMA, Bollinger, ATR, VWAP, OBV) and recursive ones (EMA, MACD,
RSI, ADX, Supertrend) share one Arrow-batched `applyInPandas` pass per symbol and
so a single shuffle.  A window function would go through all 200 days of the
longest average again for every row; here whole series are added instead.  A
symbol's group is its deduplicated daily history (one row per trading day), which
stays small no matter how often its bars were re-landed.

Recursive averages follow the unadjusted exponential form: they start at the
first non-null input, `y = (1 - a) * y_prev + a * x`; a null input repeats
`y_prev`, and after `k` nulls the next value is `(w * y_prev + a * x) / (w + a)`
with `w = (1 - a) ** (k + 1)`.  That is pandas' `ewm(adjust=False)`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INDICATOR_COLUMNS = ["rsi_14", "macd", "macd_signal", "macd_hist", "sma_50", "sma_200", "ema_21",
                     "bb_mid", "bb_upper", "bb_lower", "atr_14", "adx_14", "vwap_14", "obv",
                     "supertrend", "supertrend_dir"]
ROLLING_COLUMNS = ["sma_50", "sma_200", "bb_mid", "bb_upper", "bb_lower", "atr_14", "vwap_14", "obv"]

# Declared storage types of the technical_indicators table.
STORED_TYPES = {
    "close": "decimal(14,4)", "rsi_14": "decimal(8,4)", "macd": "decimal(12,4)",
    "macd_signal": "decimal(12,4)", "macd_hist": "decimal(12,4)", "sma_50": "decimal(14,4)",
    "sma_200": "decimal(14,4)", "ema_21": "decimal(14,4)", "bb_mid": "decimal(14,4)",
    "bb_upper": "decimal(14,4)", "bb_lower": "decimal(14,4)", "atr_14": "decimal(12,4)",
    "adx_14": "decimal(8,4)", "vwap_14": "decimal(14,4)", "obv": "decimal(18,2)",
    "supertrend": "decimal(14,4)", "supertrend_dir": "tinyint",
}


def as_double_bars(daily: DataFrame) -> DataFrame:
    """Price rows with close, high, low and volume as doubles, clustered by symbol.

    The explicit repartition by symbol (to the session's shuffle partition
    count) is the one shuffle that the grouped pass needs; being explicit keeps
    adaptive execution from merging it into a few large partitions, which would
    leave that CPU-bound pass on a few cores.
    """
    setting = daily.sparkSession.conf.get("spark.sql.shuffle.partitions")
    n = int(setting) if str(setting).isdigit() else daily.sparkSession.sparkContext.defaultParallelism
    return daily.select("symbol", "date", *[F.col(c).cast("double").alias(c)
                                            for c in ("open", "high", "low", "close", "volume")]) \
                .repartition(n, "symbol")


# -------------------------------------------------------------------- rolling

def trailing_sum(x: np.ndarray, n: int) -> np.ndarray:
    """Sum of each day's value and the `n - 1` before it; NaN where one is missing or there are too few.

    Adds whole series, shifted by a day each, so a day costs no more for a long window than `n` additions.
    """
    out = np.full(len(x), np.nan)
    if len(x) >= n:
        total = np.zeros(len(x) - n + 1)
        for k in range(n):
            total += x[k:k + len(total)]
        out[n - 1:] = total
    return out


def trailing_deviation(x: np.ndarray, n: int) -> np.ndarray:
    """Sample standard deviation over the same days as `trailing_sum`."""
    out = np.full(len(x), np.nan)
    if len(x) >= n > 1:
        mean, squares = np.zeros((2, len(x) - n + 1))
        for k in range(n):
            delta = x[k:k + len(mean)] - mean
            step = delta / (k + 1)
            mean += step
            squares += delta * (delta - step)
        out[n - 1:] = np.sqrt(squares / (n - 1))
    return out


def rolling_measures(pdf: pd.DataFrame, bb_n: int = 20, bb_k: float = 2.0, atr_n: int = 14, vwap_n: int = 14,
                     sma_windows=(50, 200)) -> dict[str, np.ndarray]:
    """SMA, Bollinger, true range, ATR, VWAP and OBV of one symbol's rows in date order."""
    high, low, close, volume = (pdf[c].to_numpy(dtype="float64") for c in ("high", "low", "close", "volume"))
    out = {f"sma_{n}": trailing_sum(close, n) / n for n in sma_windows}
    mid, reach = trailing_sum(close, bb_n) / bb_n, bb_k * trailing_deviation(close, bb_n)
    tr = _tr(high, low, close)
    out |= {"bb_mid": mid, "bb_upper": mid + reach, "bb_lower": mid - reach, "tr": tr, f"atr_{atr_n}": trailing_sum(tr, atr_n) / atr_n}
    traded = trailing_sum((high + low + close) / 3 * volume, vwap_n)
    out[f"vwap_{vwap_n}"] = _safe_div(traded, trailing_sum(volume, vwap_n))
    signed = np.sign(np.diff(close, prepend=np.nan))
    flow = np.where(np.isnan(signed), 0.0, signed) * volume
    out["obv"] = np.where(np.isnan(volume), np.nan, np.cumsum(np.where(np.isnan(flow), 0.0, flow)))
    return out


def with_rolling(bars: DataFrame, **windows) -> DataFrame:
    """`bars` with the columns of `rolling_measures`, whose keyword arguments it takes."""
    names = list(rolling_measures(pd.DataFrame(columns=["high", "low", "close", "volume"]), **windows))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
        return pdf.assign(**rolling_measures(pdf, **windows))

    return bars.groupBy("symbol").applyInPandas(run, T.StructType([*bars.schema.fields, *_schema(names, [T.DoubleType()] * len(names))]))


# ------------------------------------------------------------ recurrences (pandas)

def ewm(x, a: float) -> np.ndarray:
    """Unadjusted recursive average (pandas `ewm(adjust=False)`), NaN before the first value."""
    return pd.Series(np.asarray(x, dtype="float64")).ewm(alpha=a, adjust=False).mean().to_numpy()


def _safe_div(num: np.ndarray, den: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        out = num / den
    out[~np.isfinite(den) | (den == 0)] = np.nan
    return out


def _tr(high, low, close) -> np.ndarray:
    pc = np.concatenate([[np.nan], close[:-1]])
    with np.errstate(invalid="ignore"):
        return np.fmax(np.fmax(high - low, np.abs(high - pc)), np.abs(low - pc))


def ema_series(close: np.ndarray, span: int) -> np.ndarray:
    return ewm(close, 2.0 / (span + 1))


def macd_series(close, fast=12, slow=26, signal=9):
    line = ema_series(close, fast) - ema_series(close, slow)
    sig = ema_series(line, signal)
    return line, sig, line - sig


def rsi_series(close, n=14) -> np.ndarray:
    delta = np.concatenate([[np.nan], np.diff(close)])
    gain = np.where(np.isnan(delta), np.nan, np.maximum(delta, 0.0))
    loss = np.where(np.isnan(delta), np.nan, np.maximum(-delta, 0.0))
    g, l_ = ewm(gain, 1.0 / n), ewm(loss, 1.0 / n)
    ratio = _safe_div(g, l_)
    return 100.0 - 100.0 / (1.0 + ratio)


def adx_series(high, low, close, n=14):
    ph = np.concatenate([[np.nan], high[:-1]])
    pl = np.concatenate([[np.nan], low[:-1]])
    up, down = high - ph, pl - low
    with np.errstate(invalid="ignore"):
        plus_dm = np.where((up > down) & (up > 0), up, 0.0)
        minus_dm = np.where((down > up) & (down > 0), down, 0.0)
    a = 1.0 / n
    s_tr = ewm(_tr(high, low, close), a)
    plus_di = 100.0 * _safe_div(ewm(plus_dm, a), s_tr)
    minus_di = 100.0 * _safe_div(ewm(minus_dm, a), s_tr)
    dx = 100.0 * _safe_div(np.abs(plus_di - minus_di), plus_di + minus_di)
    return plus_di, minus_di, ewm(dx, a)


def supertrend_series(high, low, close, n=10, k=3.0):
    """Supertrend line and direction, without a loop over the days.

    Every day's final bands follow from its own and the previous day's raw bands.  What passes
    from day to day is the side of the line, so each day is a map from the previous side to the
    next: it sets the side, keeps it or flips it.  A day's side is the one last set, flipped
    once for every flip since.
    """
    reach = k * ewm(_tr(high, low, close), 1.0 / n)
    raw = np.stack([(high + low) / 2.0 + reach, (high + low) / 2.0 - reach])
    before = np.concatenate([raw[:, :1], raw[:, :-1]], axis=1)
    before = np.where(np.isnan(before), raw, before)
    close_before = np.concatenate([close[:1], close[:-1]])
    moved = np.stack([(raw[0] < before[0]) | (close_before > before[0]), (raw[1] > before[1]) | (close_before < before[1])])
    final = np.where(moved, raw, before)
    live = ~np.isnan(raw).any(axis=0)
    live[:1] = False

    leaves_upper, holds_lower = ~(close <= final[0]), close >= final[1]
    # A line that equals the previous upper band is judged by the upper band, any other by the lower.
    at_upper = np.concatenate([np.zeros((2, 1), bool), final[:, :-1] == before[0, 1:]], axis=1)
    from_below, from_above = np.where(at_upper, leaves_upper, holds_lower)
    starts = live & ~np.concatenate([[False], live[:-1]])
    is_set = starts | (from_below == from_above) | ~live
    value = np.where(starts, leaves_upper, from_below)
    last_set = np.maximum.accumulate(np.where(is_set, np.arange(len(close)), 0))
    flips = np.cumsum(~is_set & from_below)
    rising = value[last_set] ^ ((flips - flips[last_set]) % 2 == 1)
    line = np.where(live, np.where(rising, final[1], final[0]), np.nan)
    return line, np.where(live, np.where(rising, 1.0, -1.0), np.nan)


def recurrences(pdf: pd.DataFrame, wanted: list[str], st_n: int = 10, st_k: float = 3.0) -> pd.DataFrame:
    """The indicators among `wanted` for one symbol's rows (any order in, date order out)."""
    pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
    high, low, close = (pdf[c].to_numpy(dtype="float64") for c in ("high", "low", "close"))
    groups = {
        tuple(ROLLING_COLUMNS): lambda: map(rolling_measures(pdf).get, ROLLING_COLUMNS),
        ("ema_21",): lambda: [ema_series(close, 21)],
        ("macd", "macd_signal", "macd_hist"): lambda: macd_series(close),
        ("rsi_14",): lambda: [rsi_series(close)],
        ("plus_di", "minus_di", "adx_14"): lambda: adx_series(high, low, close),
        ("supertrend", "supertrend_dir"): lambda: supertrend_series(high, low, close, st_n, st_k),
    }
    for names, compute in groups.items():
        if not set(names).isdisjoint(wanted):
            for name, values in zip(names, compute()):
                pdf[name] = values
    return pdf


def _schema(names, types) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in zip(names, types)])


def recurrent_pass(df: DataFrame, out_cols: list[str], st_n: int = 10, st_k: float = 3.0) -> DataFrame:
    """Run `recurrences` per symbol and keep `out_cols` (symbol and date first)."""
    in_types = {f.name: f.dataType for f in df.schema.fields}
    types = []
    for c in out_cols:
        if c in in_types:
            types.append(in_types[c])
        elif c == "supertrend_dir":
            types.append(T.ByteType())
        else:
            types.append(T.DoubleType())
    schema = _schema(out_cols, types)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        res = recurrences(pdf, out_cols, st_n, st_k)
        res = res.replace([np.inf, -np.inf], np.nan)
        out = res[out_cols].copy()
        if "supertrend_dir" in out_cols:
            out["supertrend_dir"] = out["supertrend_dir"].astype("Int8")
        return out

    return df.groupBy("symbol").applyInPandas(run, schema)


# ----------------------------------------------------------------- public jobs

def sma_50_200(daily: DataFrame) -> DataFrame:
    return with_rolling(as_double_bars(daily)).select("symbol", "date", "sma_50", "sma_200")


def bollinger_bands(daily: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    return with_rolling(as_double_bars(daily), bb_n=n, bb_k=k).select("symbol", "date", "bb_mid", "bb_upper", "bb_lower")


def average_true_range(daily: DataFrame, n: int = 14) -> DataFrame:
    return with_rolling(as_double_bars(daily), atr_n=n).select("symbol", "date", "tr", f"atr_{n}")


def rolling_vwap(daily: DataFrame, n: int = 14) -> DataFrame:
    return with_rolling(as_double_bars(daily), vwap_n=n).select("symbol", "date", f"vwap_{n}")


def on_balance_volume(daily: DataFrame) -> DataFrame:
    return with_rolling(as_double_bars(daily)).select("symbol", "date", "obv")


def ema_21(daily: DataFrame) -> DataFrame:
    return recurrent_pass(as_double_bars(daily), ["symbol", "date", "ema_21"])


def macd(daily: DataFrame) -> DataFrame:
    return recurrent_pass(as_double_bars(daily), ["symbol", "date", "macd", "macd_signal", "macd_hist"])


def rsi_14(daily: DataFrame) -> DataFrame:
    return recurrent_pass(as_double_bars(daily), ["symbol", "date", "rsi_14"])


def adx_14(daily: DataFrame) -> DataFrame:
    return recurrent_pass(as_double_bars(daily), ["symbol", "date", "plus_di", "minus_di", "adx_14"])


def supertrend(daily: DataFrame, n: int = 10, k: float = 3.0) -> DataFrame:
    return recurrent_pass(as_double_bars(daily), ["symbol", "date", "supertrend", "supertrend_dir"], n, k)


def technical_indicators(daily: DataFrame) -> DataFrame:
    """The sixteen indicator columns per symbol and day with a non-null close.

    Indicators are computed over every stored row (null closes included) and rows
    with a null close are dropped afterwards; NaN and infinity become null.
    """
    out = recurrent_pass(as_double_bars(daily), ["symbol", "date", "close"] + INDICATOR_COLUMNS)
    out = out.filter(F.col("close").isNotNull())
    return out.select("symbol", "date", "close",
                      *[F.when(~F.isnan(c), F.col(c)).alias(c) if c != "supertrend_dir" else F.col(c)
                        for c in INDICATOR_COLUMNS])


def to_stored_types(indicators: DataFrame) -> DataFrame:
    """Cast indicator doubles to the declared decimals of the stored table (overflow is null)."""
    return indicators.select("symbol", "date", *[F.col(c).try_cast(t).alias(c) for c, t in STORED_TYPES.items()])


def latest_rows(df: DataFrame, n: int, order_col: str = "date", key: str = "symbol") -> DataFrame:
    """Per key, the `n` rows with the latest `order_col`, numbered `pos` from 1 (newest)."""
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return df.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= n)
