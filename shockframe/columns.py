"""Column names shared across the library's tables."""

SERIES = "series_id"
DATE = "obs_date"
INDICATOR = "indicator"
VALUE = "obs_value"
TARGET = "target"

DAY_KEY = (SERIES, DATE)
CELL_KEY = (SERIES, DATE, INDICATOR)


def component_names(n_components: int) -> tuple[str, ...]:
    """Return the column names of the first ``n_components`` principal components."""
    return tuple(f"pc_{i}" for i in range(1, n_components + 1))


PRICE_FEATURES = (
    "close",
    "log_return",
    "volatility_30",
    "log_return_10",
    "sma_7",
    "sma_21",
    "band_upper",
    "band_lower",
    "rsi_14",
)
BASE_FEATURES = (*PRICE_FEATURES, "sentiment")
MACRO_FEATURES = (
    "inflation_base",
    "inflation_quote",
    "interest_rate_base",
    "interest_rate_quote",
)
MODEL_FEATURES = (*BASE_FEATURES, "cluster", *component_names(5), *MACRO_FEATURES)
PANEL_INDICATORS = (*MODEL_FEATURES, TARGET)

FEATURE_FAMILIES = {
    "price": ("close", "log_return", "volatility_30", "log_return_10"),
    "chart": ("sma_7", "sma_21", "band_upper", "band_lower", "rsi_14"),
    "news": ("sentiment",),
    "latent": ("cluster", *component_names(5)),
    "macro": MACRO_FEATURES,
}
