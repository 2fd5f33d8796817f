"""Layouts of the trip services, the zone lookup and the message topics.

Column order matters: CSV files bind fields by position, and the green and
yellow layouts order the same columns differently.
"""

from __future__ import annotations

from pyspark.sql import types as T

YELLOW_DDL = (
    "VendorID INT, tpep_pickup_datetime TIMESTAMP, tpep_dropoff_datetime TIMESTAMP, "
    "passenger_count INT, trip_distance DOUBLE, RatecodeID INT, store_and_fwd_flag STRING, "
    "PULocationID INT, DOLocationID INT, payment_type INT, fare_amount DOUBLE, extra DOUBLE, "
    "mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE, "
    "total_amount DOUBLE, congestion_surcharge DOUBLE")

GREEN_DDL = (
    "VendorID INT, lpep_pickup_datetime TIMESTAMP, lpep_dropoff_datetime TIMESTAMP, "
    "store_and_fwd_flag STRING, RatecodeID INT, PULocationID INT, DOLocationID INT, "
    "passenger_count INT, trip_distance DOUBLE, fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE, "
    "tip_amount DOUBLE, tolls_amount DOUBLE, ehail_fee DOUBLE, improvement_surcharge DOUBLE, "
    "total_amount DOUBLE, payment_type INT, trip_type INT, congestion_surcharge DOUBLE")

FHV_DDL = (
    "hvfhs_license_num STRING, dispatching_base_num STRING, pickup_datetime TIMESTAMP, "
    "dropoff_datetime TIMESTAMP, PULocationID INT, DOLocationID INT, SR_Flag STRING, "
    "Affiliated_base_number STRING")

# For-hire monthly files carry no licence column.
FHV_FILE_DDL = (
    "dispatching_base_num STRING, pickup_datetime TIMESTAMP, dropoff_datetime TIMESTAMP, "
    "PULocationID INT, DOLocationID INT, SR_Flag STRING, Affiliated_base_number STRING")

ZONES_DDL = "LocationID STRING, Borough STRING, Zone STRING, service_zone STRING"

# A ride as published on the rides topic: vendor and payment type are text,
# the rate code and both zone ids are 64-bit.
RIDE_MESSAGE_DDL = (
    "VendorID STRING, tpep_pickup_datetime TIMESTAMP, tpep_dropoff_datetime TIMESTAMP, "
    "passenger_count INT, trip_distance DOUBLE, RatecodeID BIGINT, store_and_fwd_flag STRING, "
    "PULocationID BIGINT, DOLocationID BIGINT, payment_type STRING, fare_amount DOUBLE, "
    "extra DOUBLE, mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, "
    "improvement_surcharge DOUBLE, total_amount DOUBLE, congestion_surcharge DOUBLE")

PICKUP_MESSAGE_DDL = "PULocationID BIGINT, tpep_pickup_datetime TIMESTAMP"

# Envelope of a captured topic: position, partition, record time, key, value.
MESSAGE_DDL = ("msg_offset BIGINT, msg_partition INT, record_time TIMESTAMP, "
               "key STRING, value STRING")

SERVICES = ("yellow", "green", "fhv")

# The pickup and drop-off time column of each service layout.
TIME_COLUMNS = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv": ("pickup_datetime", "dropoff_datetime"),
}

# Layout of each service's monthly files.
FILE_DDL = {"yellow": YELLOW_DDL, "green": GREEN_DDL, "fhv": FHV_FILE_DDL}

# Spellings used by the 2019 for-hire files, mapped to the later ones.
FHV_LEGACY_NAMES = {
    "dropOff_datetime": "dropoff_datetime",
    "PUlocationID": "PULocationID",
    "DOlocationID": "DOLocationID",
}


_SIMPLE_TYPES = {"INT": T.IntegerType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(),
                 "STRING": T.StringType(), "TIMESTAMP": T.TimestampType(), "DATE": T.DateType(),
                 "BOOLEAN": T.BooleanType(), "BINARY": T.BinaryType(), "LONG": T.LongType()}


def struct_of(ddl: str) -> T.StructType:
    """A StructType from a flat ``name TYPE, ...`` column list (no session
    needed, so layouts can be built at import time)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name.upper()], True))
    return T.StructType(fields)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in struct_of(ddl).fields]
