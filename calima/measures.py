"""Air quality and weather measure definitions and their thresholds."""

from dataclasses import dataclass

AIR = "air"
WEATHER = "weather"
SOURCES = (AIR, WEATHER)


@dataclass(frozen=True)
class Measure:
    """A source variable with its column mapping, daily aggregation and thresholds.

    Staging, the daily rollup and the range check are all driven by a list of these, so adding a
    pollutant only requires a new entry.
    """

    source: str
    variable: str
    column: str
    daily_stat: str | None = "mean"
    daily_name: str | None = None
    daily_limit: float | None = None
    min_valid: float | None = None
    max_valid: float | None = None

    @property
    def daily_column(self) -> str:
        return self.daily_name or self.column

    @property
    def flag_column(self) -> str:
        return f"{self.column}_over_who"


# Daily limits are the WHO 2021 guideline values for 24-hour means. Pollutants are in µg/m³.
PM2_5 = Measure(
    AIR, "pm2_5", "pm2_5", daily_limit=15.0, min_valid=0.0, max_valid=2000.0
)
PM10 = Measure(AIR, "pm10", "pm10", daily_limit=45.0, min_valid=0.0, max_valid=2000.0)
NO2 = Measure(AIR, "nitrogen_dioxide", "no2", min_valid=0.0)
OZONE = Measure(
    AIR, "ozone", "o3", daily_stat="max", daily_name="o3_max", min_valid=0.0
)
DUST = Measure(AIR, "dust", "dust")
AQI = Measure(AIR, "european_aqi", "eaqi", daily_stat=None)
TEMPERATURE = Measure(WEATHER, "temperature_2m", "temp_c")
WIND = Measure(
    WEATHER, "wind_speed_10m", "wind_kmh", daily_stat="max", daily_name="wind_max_kmh"
)
RAIN = Measure(WEATHER, "precipitation", "rain_mm", daily_stat="sum")

AIR_MEASURES = (PM2_5, PM10, NO2, OZONE, DUST, AQI)
WEATHER_MEASURES = (TEMPERATURE, WIND, RAIN)
MEASURES = AIR_MEASURES + WEATHER_MEASURES
PARTICLES = (PM2_5, PM10)
POLLUTANTS = (PM2_5, PM10, NO2, OZONE)
