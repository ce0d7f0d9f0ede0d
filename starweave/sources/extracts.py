"""The eight raw extracts of the order star, read with their declared schemas.

Each extract is stored as ``<base>/<file>.parquet``. Jobs refer to them by the
star's role names (region, nation, customer, supplier, part, partsupp, orders,
lineitem); the file names are the delivery's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Role name -> stored file name of each extract.
EXTRACT_FILES = {
    "region": "geo_region",
    "nation": "geo_nation",
    "customer": "buyer",
    "supplier": "maker",
    "part": "product",
    "partsupp": "offer",
    "orders": "purchase",
    "lineitem": "order_line",
}

_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


# Declared column order and types of every extract. Dates are YYYY-MM-DD text.
SCHEMAS: dict[str, T.StructType] = {
    "region": _schema("r_regionkey int, r_name string, r_comment string"),
    "nation": _schema("n_nationkey int, n_name string, n_regionkey int, n_comment string"),
    "customer": _schema(
        "c_custkey bigint, c_name string, c_address string, c_nationkey int, c_phone string, "
        "c_acctbal double, c_mktsegment string, c_comment string"
    ),
    "supplier": _schema(
        "s_suppkey bigint, s_name string, s_address string, s_nationkey int, s_phone string, "
        "s_acctbal double, s_comment string"
    ),
    "part": _schema(
        "p_partkey bigint, p_name string, p_mfgr string, p_brand string, p_type string, "
        "p_size int, p_container string, p_retailprice double, p_comment string"
    ),
    "partsupp": _schema(
        "ps_partkey bigint, ps_suppkey bigint, ps_availqty int, ps_supplycost double, ps_comment string"
    ),
    "orders": _schema(
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate string, o_orderpriority string, o_clerk string, o_shippriority int, o_comment string"
    ),
    "lineitem": _schema(
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate string, l_commitdate string, l_receiptdate string, "
        "l_shipinstruct string, l_shipmode string, l_comment string"
    ),
}

LINEITEM_SCHEMA = SCHEMAS["lineitem"]


def extract_path(base_dir: str, role: str) -> str:
    return f"{base_dir.rstrip('/')}/{EXTRACT_FILES[role]}.parquet"


def read_extract(spark: SparkSession, base_dir: str, role: str) -> DataFrame:
    """One extract with its declared schema, columns in declared order."""
    schema = SCHEMAS[role]
    return spark.read.schema(schema).parquet(extract_path(base_dir, role)).select(*schema.names)


def read_star(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All eight extracts keyed by role name. Reads are lazy; nothing is scanned yet."""
    return {role: read_extract(spark, base_dir, role) for role in EXTRACT_FILES}


def register_star(star: dict[str, DataFrame]) -> None:
    """Register each extract as a temporary view under its role name."""
    for role, df in star.items():
        df.createOrReplaceTempView(role)


def save_star_to_catalog(spark: SparkSession, star: dict[str, DataFrame], database: str,
                         location: str) -> None:
    """Save the extracts as tables of ``database`` whose data lives under ``location``.

    The tables are external (their files sit in ``location``, which must not
    exist yet), so they stay visible after the job and can be shared by later
    sessions of the same catalog. An earlier external table of the same name
    is unregistered first, which leaves its files in place; a managed one is
    refused, since dropping it would delete its data.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for role, df in star.items():
        name = f"{database}.{role}"
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise FileExistsError(f"{name} is a managed table; choose another database")
            spark.sql(f"DROP TABLE `{database}`.`{role}`")
        (df.write.mode("errorifexists").format("parquet")
           .option("path", f"{location}/{role}")
           .saveAsTable(f"`{database}`.`{role}`"))


def read_star_from_catalog(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The eight extracts read back by database and table name."""
    return {
        role: spark.table(f"`{database}`.`{role}`").select(*SCHEMAS[role].names)
        for role in EXTRACT_FILES
    }
