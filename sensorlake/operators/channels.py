"""Raw channel names of each instrument and the output names they map to.

These are fixed by the instruments' telemetry: (raw name, output channel,
units). They are small literal tables applied as map expressions, so the
name filter still reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weather station (WXT): raw name, channel, units.
WXT = [
    ("wxt.env.temp", "temp", "degC"),
    ("wxt.env.humidity", "humidity", "%"),
    ("wxt.env.pressure", "pressure", "hPa"),
    ("wxt.rain.accumulation", "rain", "mm"),
    ("wxt.wind.speed", "wind_speed", "m/s"),
    ("wxt.wind.direction", "wind_dir", "degree"),
]

# Air-quality unit (AQT): raw name, channel, units. Housekeeping names
# (aqt.house.*) are deliberately absent.
AQT = [
    ("aqt.env.temp", "temp", "degC"),
    ("aqt.env.humidity", "humidity", "%"),
    ("aqt.env.pressure", "pressure", "hPa"),
    ("aqt.gas.co", "co", "ppm"),
    ("aqt.gas.no", "no", "ppm"),
    ("aqt.gas.no2", "no2", "ppm"),
    ("aqt.gas.ozone", "o3", "ppm"),
    ("aqt.particle.pm1", "pm1", "ug/m3"),
    ("aqt.particle.pm2.5", "pm25", "ug/m3"),
    ("aqt.particle.pm10", "pm10", "ug/m3"),
]

# Ambient sensor (BME680); the same names are also used by other sensors.
AMBIENT = [
    ("env.temperature", "temp", "degC"),
    ("env.relative_humidity", "humidity", "%"),
    ("env.pressure", "pressure", "hPa"),
    ("env.gas_resistance", "gas_resistance", "ohm"),
]
AMBIENT_SENSOR = "bme680"

# Optical rain gauge (RG-15).
RAIN_GAUGE = [
    ("env.raingauge.event_acc", "event_acc", "mm"),
    ("env.raingauge.total_acc", "total_acc", "mm"),
    ("env.raingauge.rint", "rint", "mm/h"),
]

# Sap-flow meter.
SAP_FLOW = [
    ("uncorrected_inner", "inner", "cm/h"),
    ("uncorrected_outer", "outer", "cm/h"),
    ("battery_voltage", "battery", "V"),
]

# Soil and radiation logger (MFR): nineteen output columns, depths renamed.
SOIL_LOGGER = [
    ("air_temperature", "air_temp", "degC"),
    ("barometric_pressure", "pressure", "Pa"),
    ("relative_humidity", "humidity", "%"),
    ("vapour_pressure_deficit", "vpd", "kPa"),
    ("in_shortwave", "in_shortwave", "W/m2"),
    ("out_shortwave", "out_shortwave", "W/m2"),
    ("in_longwave", "in_longwave", "W/m2"),
    ("out_longwave", "out_longwave", "W/m2"),
    ("heat_flux", "heat_flux", "W/m2"),
    ("temp_d1", "temp_15cm", "degC"),
    ("temp_d2", "temp_30cm", "degC"),
    ("temp_d3", "temp_45cm", "degC"),
    ("temp_d4", "temp_60cm", "degC"),
    ("vwc_d1", "vwc_15cm", "m3/m3"),
    ("vwc_d2", "vwc_30cm", "m3/m3"),
    ("vwc_d3", "vwc_45cm", "m3/m3"),
    ("vwc_d4", "vwc_60cm", "m3/m3"),
    ("battery_voltage", "battery_voltage", "V"),
    ("solar_voltage", "solar_voltage", "V"),
]

UPTIME = "sys.uptime"

# Sensor tag of each instrument, used to attribute raw readings.
SENSOR_INSTRUMENT = [
    ("vaisala-wxt536", "wxt"),
    ("vaisala-aqt530", "aqt"),
    ("bme680", "bme680"),
    ("rg-15", "raingauge"),
    ("sfm1x", "sapflow"),
    ("mfr-logger", "mfr"),
]

INSTRUMENTS = ["wxt", "aqt", "bme680", "raingauge", "mfr", "sapflow"]


def names(table: list[tuple[str, str, str]]) -> list[str]:
    return [raw for raw, _, _ in table]


def lookup(mapping: dict[str, str], key: str | Column) -> Column:
    """Literal map lookup; null for keys outside the map."""
    k = F.col(key) if isinstance(key, str) else key
    pairs = []
    for a, b in mapping.items():
        pairs += [F.lit(a), F.lit(b)]
    return F.try_element_at(F.create_map(*pairs), k)


def archive_channels() -> list[tuple[str, str, str, str]]:
    """(instrument, raw name, channel, units) of the archived instruments."""
    return [("wxt", *row) for row in WXT] + [("aqt", *row) for row in AQT]
