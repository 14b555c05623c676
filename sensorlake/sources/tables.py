"""Declared schemas of the landed tables and a reader that applies them.

Reading with an explicit schema keeps the plan stable when a file set lacks
a column, and lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "network_readings": "node string, ts timestamp, name string, value string, sensor string",
    "observations": (
        "ts timestamp, node string, name string, value string, sensor string, "
        "serial string, host string, plugin string, meta map<string,string>"
    ),
    "bins": (
        "node string, instrument string, serial string, channel string, bin_ts timestamp, "
        "mean double, n bigint, std double, units string, chunk_start timestamp, "
        "built_at timestamp"
    ),
    "sites": (
        "node string, site string, full_name string, lat double, lon double, "
        "has_aqt boolean, has_wxt boolean, has_raingauge boolean, has_bme680 boolean, "
        "has_mfr boolean, has_sapflow boolean, has_lorawan boolean, "
        "devices array<struct<instrument:string,serial:string,label:string,lat:double,lon:double>>, "
        "deployments array<struct<instrument:string,start_date:date,end_date:date>>"
    ),
    "manifests": (
        "vsn string, site_id string, source string, fetched_at timestamp, "
        "computes array<struct<name:string,serial_no:string,is_active:boolean,hw_model:string>>"
    ),
    "stations": "station string, network string, name string, lat double, lon double",
    "airport_reports": (
        "station string, valid string, tmpc string, dwpc string, relh string, drct string, "
        "sknt string, gust string, mslp string, alti string, vsby string, p01i string, "
        "wxcodes string"
    ),
    "daily_gauges": "station string, day date, precip_in string",
    "published_weather": (
        "site string, file string, ts timestamp, temperature double, dewpoint double, "
        "wetbulb double, humidity double, pressure double, rainfall double, "
        "wind_mean_10s double, wind_max_10s double, wind_dir_10s double"
    ),
    "variable_attrs": (
        "dataset string, file string, variable string, units string, standard_name string, "
        "long_name string, dims map<string,bigint>"
    ),
    "catalog": (
        "idx bigint, doi string, name string, viewUrl string, "
        "distribution array<struct<name:string,contentUrl:string,identifier:string,"
        "contentSize:double,encodingFormat:string>>"
    ),
    "sheet_rows": "workbook string, sheet string, row_no int, cells array<string>",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
