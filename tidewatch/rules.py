"""Window sizes, thresholds and keyword lists used by the analytics and checks."""

from dataclasses import dataclass

from tidewatch.functions.millis import DAY_MS, HOUR_MS, MINUTE_MS


@dataclass(frozen=True)
class Rules:
    """Business rule settings. All thresholds are exclusive: an equal value does not trigger."""

    # Allowed lateness: streaming windows and joins drop records whose arrival lag exceeds this.
    lateness_ms: int = DAY_MS
    # Slide interval for sliding windows.
    hop_ms: int = MINUTE_MS
    # Maximum event-time difference (inclusive) for joining records from two streams.
    pairing_ms: int = 2 * MINUTE_MS

    # Stock analytics.
    average_window_ms: int = 5 * MINUTE_MS
    average_change_percent: float = 5.0
    surge_window_ms: int = MINUTE_MS
    surge_factor: float = 3.0
    volatility_prices: int = 20
    volatility_threshold: float = 0.02
    overview_window_ms: int = MINUTE_MS
    listed_symbols: int = 3
    # Symbols to match in search pages; the first match is used.
    watched_symbols: tuple[str, ...] = (
        "AAPL",
        "GOOGL",
        "MSFT",
        "AMZN",
        "TSLA",
        "META",
        "NVDA",
        "NFLX",
    )

    # User analytics.
    session_gap_ms: int = 30 * MINUTE_MS
    complete_journey_events: int = 5
    profile_window_ms: int = HOUR_MS
    high_engagement_events: int = 10
    medium_engagement_events: int = 3
    high_engagement_score: float = 7.0
    medium_engagement_score: float = 4.0
    funnel_window_ms: int = DAY_MS
    # Event types that count as a step of the conversion funnel.
    conversion_types: tuple[str, ...] = (
        "PURCHASE",
        "SIGNUP",
        "SUBSCRIPTION",
        "ADD_TO_CART",
    )
    cart_deadline_ms: int = 30 * MINUTE_MS

    # Sensor analytics.
    statistics_window_ms: int = 10 * MINUTE_MS
    anomaly_z_score: float = 2.5
    maintenance_battery: int = 20
    offline_ms: int = 5 * MINUTE_MS
    weather_deviation: float = 10.0

    # Record-level checks.
    high_volume: int = 100_000
    wide_spread_percent: float = 1.0
    sensor_temperature_range: tuple[float, float] = (-5.0, 50.0)
    weather_temperature_range: tuple[float, float] = (-20.0, 50.0)
    high_wind_speed: float = 50.0
    low_battery: int = 10
    user_lag_ms: int = 500
    sensor_lag_ms: int = 2_000
    weather_lag_ms: int = 5_000

    def __post_init__(self) -> None:
        for name in ("average_window_ms", "surge_window_ms", "statistics_window_ms"):
            size_ms = getattr(self, name)
            if self.hop_ms <= 0 or size_ms <= 0 or size_ms % self.hop_ms:
                raise ValueError(f"{name} must be a positive multiple of hop_ms")
        if self.volatility_prices < 2:
            raise ValueError("volatility_prices must be at least 2")


DEFAULT_RULES = Rules()
