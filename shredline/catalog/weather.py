"""A weather service that returns current conditions and three forecasts in a single response."""

from shredline.plans import Endpoint, Field, Landing, Model, Service, fields


def _key_fields(time_column: str, parent_path: str) -> list[Field]:
    """Build the composite key: latitude, longitude and a timestamp in epoch seconds."""
    return [
        Field("latitude", "float", "root.lat", key=True),
        Field("longitude", "float", "root.lon", key=True),
        Field(time_column, "int", f"{parent_path}.dt", key=True),
    ]


def _optional_fields(
    column_type: str, names: str, parent_path: str, prefix: str = ""
) -> list[Field]:
    """Build optional fields for values that the service omits when they are unavailable."""
    return fields(column_type, names, under=parent_path, prefix=prefix, optional=True)


_CURRENT_PATH = "root.current"
_MINUTELY_PATH = "root.minutely[*]"
_HOURLY_PATH = "root.hourly[*]"
_DAILY_PATH = "root.daily[*]"

CURRENT = Model(
    "weather_current",
    [
        *_key_fields("current_dt", _CURRENT_PATH),
        *_optional_fields("str", "timezone", "root"),
        *_optional_fields(
            "str",
            "main description icon",
            f"{_CURRENT_PATH}.weather[0]",
            "current_weather_",
        ),
        *_optional_fields("int", "timezone_offset", "root"),
        *_optional_fields(
            "int",
            "sunrise sunset pressure humidity clouds visibility wind_deg",
            _CURRENT_PATH,
            "current_",
        ),
        *_optional_fields(
            "int", "id", f"{_CURRENT_PATH}.weather[0]", "current_weather_"
        ),
        *_optional_fields(
            "float",
            "temp feels_like dew_point uvi wind_speed",
            _CURRENT_PATH,
            "current_",
        ),
    ],
)

MINUTELY = Model(
    "weather_minutely",
    [
        *_key_fields("minute_dt", _MINUTELY_PATH),
        *_optional_fields("float", "precipitation", _MINUTELY_PATH),
    ],
)

HOURLY = Model(
    "weather_hourly",
    [
        *_key_fields("hourly_dt", _HOURLY_PATH),
        *_optional_fields(
            "float",
            "temp feels_like dew_point uvi wind_speed wind_gust pop",
            _HOURLY_PATH,
        ),
        *_optional_fields(
            "int", "pressure humidity clouds visibility wind_deg", _HOURLY_PATH
        ),
        *_optional_fields("int", "id", f"{_HOURLY_PATH}.weather[0]", "weather_"),
        *_optional_fields(
            "str", "main description", f"{_HOURLY_PATH}.weather[0]", "weather_"
        ),
    ],
)

DAILY = Model(
    "weather_daily",
    [
        *_key_fields("daily_dt", _DAILY_PATH),
        *_optional_fields("int", "sunrise sunset moonrise moonset", _DAILY_PATH),
        *_optional_fields("int", "pressure humidity wind_deg clouds", _DAILY_PATH),
        *_optional_fields("int", "id", f"{_DAILY_PATH}.weather[0]", "weather_"),
        *_optional_fields(
            "float",
            "moon_phase dew_point wind_speed wind_gust pop uvi rain snow",
            _DAILY_PATH,
        ),
        *_optional_fields(
            "float", "day min max night eve morn", f"{_DAILY_PATH}.temp", "temp_"
        ),
        *_optional_fields(
            "float", "day night eve morn", f"{_DAILY_PATH}.feels_like", "feels_like_"
        ),
        *_optional_fields("str", "summary", _DAILY_PATH),
        *_optional_fields(
            "str", "main description", f"{_DAILY_PATH}.weather[0]", "weather_"
        ),
    ],
)

SERVICE = Service(
    "weather",
    [
        Endpoint(
            "weather", [CURRENT, MINUTELY, HOURLY, DAILY], Landing("weather_responses")
        )
    ],
    base_url="https://weather.example",
    sources=["site-main"],
)
