"""sensorlake: Spark-native analytics for environmental sensor networks.

Raw, irregular telemetry from weather stations, air-quality units, ambient
sensors, rain gauges, soil loggers and sap-flow meters becomes regular
time-binned statistics, quality flags, fault episodes, coverage and fleet
health reports, and derived weather, air-quality, soil and sap-flow products.

Every operator is a ``DataFrame -> DataFrame`` function that processes all
nodes of a network in one lazy plan; nothing is collected to the driver.
"""

__version__ = "0.4.0"
