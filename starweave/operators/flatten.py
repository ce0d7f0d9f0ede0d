"""Flattening the order star into one wide fact table.

All joins are inner equi-joins on many-to-one keys, as the star defines them.
No key is declared unique, so nothing is deduplicated: a line whose key finds
nothing vanishes, and a dimension key stored twice multiplies its lines. The
``audit_joins`` operator counts rows at each step to expose both effects.

Join strategy
-------------
* No broadcast is forced. ``nation`` and ``region`` are fixed reference lists
  (25 and 5 rows), joined together first; Spark broadcasts them because their
  measured size is under ``spark.sql.autoBroadcastJoinThreshold``, and would
  shuffle-join them if they were ever larger. Every other dimension grows
  with the data; adaptive execution turns its join into a broadcast at run
  time only when the measured side is under the threshold, and splits skewed
  partitions (a supplier or customer holding a large share of lines) when
  ``spark.sql.adaptive.skewJoin.enabled`` is on.
* The fact side is shuffled as few times as the keys allow. Orders are joined
  to customers on the orders table, which is four times smaller than the
  lines; the lines are then joined to their offers on (part, supplier) and to
  the widened orders on the order key: two shuffles of the line table instead
  of three, and the widest columns join last. Inner joins are associative, so
  the rows are exactly those of the step-by-step views.
* A table that is stored by month or by part asks for its rows in place: the last
  join then deals its rows by that value, so they are not moved again to be stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.dates import iso_instant_text, year_text
from starweave.operators.sampling import row_hash
from starweave.workspace import session_setting

CUSTOMER_VIEW_COLUMNS = [
    "c_custkey", "c_name", "c_address", "c_phone", "c_acctbal", "c_mktsegment", "c_comment",
    "c_nation", "c_region",
]
SUPPLIER_VIEW_COLUMNS = [
    "s_suppkey", "s_name", "s_address", "s_phone", "s_acctbal", "s_comment", "s_nation", "s_region",
]
PART_SUPPLIER_COLUMNS = [
    "ps_partkey", "ps_suppkey", "ps_availqty", "ps_supplycost", "ps_comment",
    "s_name", "s_address", "s_phone", "s_acctbal", "s_comment", "s_nation", "s_region",
    "p_name", "p_mfgr", "p_brand", "p_type", "p_size", "p_container", "p_retailprice", "p_comment",
]
ORDER_COLUMNS = [
    "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority",
    "o_clerk", "o_shippriority", "o_comment",
]
LINE_COLUMNS_AFTER_KEY = [
    "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_discount",
    "l_tax", "l_returnflag", "l_linestatus", "l_shipdate", "l_commitdate", "l_receiptdate",
    "l_shipinstruct", "l_shipmode", "l_comment",
]
ORDER_LINEITEM_COLUMNS = ORDER_COLUMNS + LINE_COLUMNS_AFTER_KEY + ["order_year"]
ORDER_LINEITEM_PART_SUPPLIER_COLUMNS = ORDER_LINEITEM_COLUMNS + PART_SUPPLIER_COLUMNS
CUSTOMER_FLAT_COLUMNS = [
    "c_name", "c_address", "c_phone", "c_acctbal", "c_mktsegment", "c_comment", "c_nation", "c_region",
]
# The 53 columns of the flat fact table, in order.
FLAT_COLUMNS = ORDER_LINEITEM_PART_SUPPLIER_COLUMNS + CUSTOMER_FLAT_COLUMNS
# The flat columns by the side of the joins that they come from.
FLAT_PARTS = {
    "_line": LINE_COLUMNS_AFTER_KEY,
    "_offer": PART_SUPPLIER_COLUMNS,
    "_order": ORDER_COLUMNS + ["order_year"] + CUSTOMER_FLAT_COLUMNS,
}
#: The column that ``placed_flat_table`` appends. It depends on the order key and the value to store by alone.
PLACE = "_place"


def geo(nation: DataFrame, region: DataFrame, prefix: str) -> DataFrame:
    """Nation key -> nation and region names, as ``<prefix>_nation`` and ``<prefix>_region``."""
    return (
        nation.join(region, nation.n_regionkey == region.r_regionkey, "inner")
        .select(
            F.col("n_nationkey").alias(f"{prefix}_nationkey_"),
            F.col("n_name").alias(f"{prefix}_nation"),
            F.col("r_name").alias(f"{prefix}_region"),
        )
    )


def customer_geo(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Customers with their nation key replaced by nation and region names (9 columns)."""
    g = geo(nation, region, "c")
    return customer.join(g, customer.c_nationkey == g.c_nationkey_, "inner").select(*CUSTOMER_VIEW_COLUMNS)


def supplier_geo(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Suppliers with their nation key replaced by nation and region names (8 columns)."""
    g = geo(nation, region, "s")
    return supplier.join(g, supplier.s_nationkey == g.s_nationkey_, "inner").select(*SUPPLIER_VIEW_COLUMNS)


def part_supplier(partsupp: DataFrame, part: DataFrame, supplier_view: DataFrame) -> DataFrame:
    """Offers widened with part and supplier attributes (20 columns)."""
    return (
        partsupp.join(part, partsupp.ps_partkey == part.p_partkey, "inner")
        .join(supplier_view, F.col("ps_suppkey") == supplier_view.s_suppkey, "inner")
        .select(*PART_SUPPLIER_COLUMNS)
    )


def _order_out(orders: DataFrame) -> list:
    return [
        F.col(c) if c != "o_orderdate" else iso_instant_text("o_orderdate").alias("o_orderdate")
        for c in ORDER_COLUMNS
    ]


def order_lineitem(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Lines joined to their orders; order date exported as ISO text plus its year (25 columns)."""
    o = orders.select(*_order_out(orders), year_text("o_orderdate").alias("order_year"))
    return lineitem.join(o, lineitem.l_orderkey == o.o_orderkey, "inner").select(*ORDER_LINEITEM_COLUMNS)


def order_lineitem_part_supplier(order_line: DataFrame, partsupplier: DataFrame) -> DataFrame:
    """Lines matched to the offer of their part and supplier on both keys (45 columns)."""
    cond = (order_line.l_partkey == partsupplier.ps_partkey) & (order_line.l_suppkey == partsupplier.ps_suppkey)
    return order_line.join(partsupplier, cond, "inner").select(*ORDER_LINEITEM_PART_SUPPLIER_COLUMNS)


def attach_customer(olps: DataFrame, customer_view: DataFrame) -> DataFrame:
    """The last flattening step: add the customer's attributes (53 columns)."""
    c = customer_view.withColumnRenamed("c_custkey", "c_custkey_")
    return olps.join(c, olps.o_custkey == c.c_custkey_, "inner").select(*FLAT_COLUMNS)


@dataclass
class StarViews:
    """The named views of the flattening, each a lazy DataFrame."""

    customer: DataFrame
    supplier: DataFrame
    partsupplier: DataFrame
    order_lineitem: DataFrame
    order_lineitem_part_supplier: DataFrame
    flat: DataFrame

    def named(self) -> dict[str, DataFrame]:
        return {
            "customer": self.customer,
            "supplier": self.supplier,
            "partsupplier": self.partsupplier,
            "order_lineitem": self.order_lineitem,
            "order_lineitem_part_supplier": self.order_lineitem_part_supplier,
            "order_lineitem_part_supplier_customer": self.flat,
        }


def joins_in_place(spark: SparkSession):
    """While this lasts, a join leaves rows where they are if a part of its keys has brought equal ones together.

    Spark's default is to deal them anew by all keys. Tables made of ``placed_flat_table``
    are to be written within it; without it they are the same, in more files.
    """
    return session_setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def _wide_offers(star: dict[str, DataFrame]) -> DataFrame:
    return part_supplier(star["partsupp"], star["part"], supplier_geo(star["supplier"], star["nation"], star["region"]))


def _wide_orders(star: dict[str, DataFrame]) -> DataFrame:
    """Orders with their customer."""
    c = customer_geo(star["customer"], star["nation"], star["region"]).withColumnRenamed("c_custkey", "c_custkey_")
    orders = star["orders"]
    return orders.join(c, orders.o_custkey == c.c_custkey_, "inner").select(
        *_order_out(orders), year_text("o_orderdate").alias("order_year"), *CUSTOMER_FLAT_COLUMNS
    )


def _wide_sides(star: dict[str, DataFrame], offers_by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Lines with their offer, and orders with their customer: all that is left is to join them by order key.

    With ``offers_by`` the offers are dealt by these columns, whatever brought them together before.
    """
    partsupplier = _wide_offers(star)
    if offers_by:
        partsupplier = partsupplier.repartition(*offers_by)
    lines = star["lineitem"]
    cond = (lines.l_partkey == partsupplier.ps_partkey) & (lines.l_suppkey == partsupplier.ps_suppkey)
    return lines.join(partsupplier, cond, "inner"), _wide_orders(star)


def flat_table(star: dict[str, DataFrame]) -> DataFrame:
    """The 53-column flat fact table: one row per combination of matching rows.

    Orders are widened with their customer before meeting the lines, so the
    line table is shuffled twice (by offer key, then by order key).
    """
    line_offer, wide_orders = _wide_sides(star)
    return line_offer.join(wide_orders, line_offer.l_orderkey == wide_orders.o_orderkey, "inner").select(
        *FLAT_COLUMNS
    )


def hashed_flat_table(star: dict[str, DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """The rows of ``flat_table`` with hashes for their values, so that no text is moved with the lines.

    The columns are the line's keys, those of its columns named in ``keep``, and one hash for
    each group of ``FLAT_PARTS``.
    """
    hashes = {part: row_hash(*columns).alias(part) for part, columns in FLAT_PARTS.items()}
    lines = star["lineitem"].select("l_orderkey", "l_partkey", "l_suppkey", *keep, hashes["_line"])
    offers = _wide_offers(star).select("ps_partkey", "ps_suppkey", hashes["_offer"])
    orders = _wide_orders(star).select("o_orderkey", hashes["_order"])
    return (lines.join(offers, (lines.l_partkey == offers.ps_partkey) & (lines.l_suppkey == offers.ps_suppkey))
            .join(orders, lines.l_orderkey == orders.o_orderkey)
            .select("l_orderkey", "l_partkey", "l_suppkey", *keep, *FLAT_PARTS))


def lines_with_keys(star: dict[str, DataFrame], keys: DataFrame) -> dict[str, DataFrame]:
    """The star with only the lines whose order, part and supplier are in ``keys``, and their orders and offers.

    ``keys`` has l_orderkey, l_partkey and l_suppkey, and must be small.
    """
    def kept(table: str, **names: str) -> DataFrame:
        wanted = F.broadcast(keys.select(*[F.col(k).alias(n) for k, n in names.items()]).distinct())
        return star[table].join(wanted, list(names.values()), "left_semi").select(*star[table].columns)

    return dict(star, orders=kept("orders", l_orderkey="o_orderkey"),
                partsupp=kept("partsupp", l_partkey="ps_partkey", l_suppkey="ps_suppkey"),
                lineitem=kept("lineitem", l_orderkey="l_orderkey", l_partkey="l_partkey", l_suppkey="l_suppkey"))


def _place(spark: SparkSession, by: Column, order: str) -> Column:
    """The place of rows with the value ``by``; a frequent value is shared out by order key."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return F.xxhash64(by, F.pmod(F.xxhash64(F.lit("share"), order), F.lit(max(1, tasks // 12))))


def in_place(rows: DataFrame, by: Column) -> DataFrame:
    """Rows with an ``o_orderkey``, dealt to tasks by ``by`` as ``placed_flat_table`` does, with ``PLACE`` appended."""
    return rows.withColumn(PLACE, _place(rows.sparkSession, by, "o_orderkey")).repartition(PLACE)


def placed_flat_table(star: dict[str, DataFrame], by: Column, met: DataFrame | None = None) -> DataFrame:
    """The flat fact table with its rows dealt to tasks by ``by``, a value of each line, and ``PLACE`` appended.

    The rows are those of ``flat_table``. Rows with an equal value lie in few tasks, so a
    table stored in one folder per value gets few files without another shuffle. A
    frequent value is shared out by order key. Each order goes to the places of its lines,
    or of ``met``: lines whose values are costly, or picked from copies, name here a table
    with at least the order keys and values that they may have.
    """
    place = _place(star["lineitem"].sparkSession, by, "l_orderkey")
    lines = star["lineitem"].withColumn(PLACE, place)
    line_offer, wide_orders = _wide_sides(dict(star, lineitem=lines), ["ps_partkey", "ps_suppkey"])
    places = (star["lineitem"] if met is None else met).groupBy(F.col("l_orderkey").alias("_order")).agg(
        F.collect_set(place).alias("_places"))
    placed_orders = wide_orders.join(places, F.col("o_orderkey") == F.col("_order"), "inner").select(
        *wide_orders.columns, F.explode("_places").alias("_order_place"))
    same = (F.col(PLACE) == F.col("_order_place")) & (F.col("l_orderkey") == F.col("o_orderkey"))
    return line_offer.repartition(PLACE).join(placed_orders.repartition("_order_place"), same, "inner").select(
        *FLAT_COLUMNS, PLACE)


def star_views(star: dict[str, DataFrame]) -> StarViews:
    """All six named views of the flattening, built step by step."""
    customer_view = customer_geo(star["customer"], star["nation"], star["region"])
    supplier_view = supplier_geo(star["supplier"], star["nation"], star["region"])
    partsupplier = part_supplier(star["partsupp"], star["part"], supplier_view)
    ol = order_lineitem(star["orders"], star["lineitem"])
    olps = order_lineitem_part_supplier(ol, partsupplier)
    flat = attach_customer(olps, customer_view)
    return StarViews(customer_view, supplier_view, partsupplier, ol, olps, flat)


def with_matches(rows: DataFrame, keys: dict[str, str], other: DataFrame, *counts: str) -> DataFrame:
    """``rows`` with the sums of ``counts`` over the rows of ``other`` that each one finds, 0 where it finds none.

    ``keys`` maps key columns of ``rows`` to those of ``other``, which is reduced to one
    row per key first, so no row is multiplied.
    """
    per_key = other.groupBy(*[F.col(c).alias(f"_{c}") for c in keys.values()]).agg(*[F.sum(c).alias(c) for c in counts])
    match = reduce(and_, [F.col(mine) == F.col(f"_{its}") for mine, its in keys.items()])
    return rows.join(per_key, match, "left").fillna(0, list(counts)).drop(*[f"_{c}" for c in keys.values()])


def match_counts(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The keys of each dimension row, and how many joined rows the flattening makes of it.

    The counts are ``customers``, ``suppliers`` and ``offers``; a row of ``orders`` has
    ``orders`` (always 1) and ``customers``.
    """
    one = F.lit(1).cast("long")
    places = with_matches(star["nation"].select("n_nationkey", "n_regionkey"), {"n_regionkey": "r_regionkey"},
                          star["region"].select("r_regionkey", one.alias("places")), "places")
    customers = with_matches(star["customer"].select("c_custkey", "c_nationkey"), {"c_nationkey": "n_nationkey"},
                             places, "places").withColumnRenamed("places", "customers")
    suppliers = with_matches(star["supplier"].select("s_suppkey", "s_nationkey"), {"s_nationkey": "n_nationkey"},
                             places, "places").withColumnRenamed("places", "suppliers")
    offers = with_matches(star["partsupp"].select("ps_partkey", "ps_suppkey"), {"ps_partkey": "p_partkey"},
                          star["part"].select("p_partkey", one.alias("parts")), "parts")
    offers = with_matches(offers, {"ps_suppkey": "s_suppkey"}, suppliers, "suppliers").select(
        "ps_partkey", "ps_suppkey", (F.col("parts") * F.col("suppliers")).alias("offers"))
    orders = with_matches(star["orders"].select("o_orderkey", "o_custkey", one.alias("orders")),
                          {"o_custkey": "c_custkey"}, customers, "customers")
    return {"customer": customers, "supplier": suppliers, "partsupp": offers, "orders": orders}


def _line_matches(lines: DataFrame, found: dict[str, DataFrame]) -> DataFrame:
    """Lines with the ``offers``, ``orders`` and ``customers`` that they are joined to."""
    lines = with_matches(lines, {"l_partkey": "ps_partkey", "l_suppkey": "ps_suppkey"}, found["partsupp"], "offers")
    return with_matches(lines, {"l_orderkey": "o_orderkey"}, found["orders"], "orders", "customers")


def audit_joins(star: dict[str, DataFrame]) -> DataFrame:
    """Row counts before and after each flattening join, as (stage, rows).

    No join is carried out in full: each line looks up how many rows its keys find, so one
    pass over the lines, with only their keys, counts all the stages they go through.
    """
    found = match_counts(star)
    lines = _line_matches(star["lineitem"].select("l_orderkey", "l_partkey", "l_suppkey"), found)
    passes = [
        (star["region"], {"region": F.lit(1)}),
        (star["nation"], {"nation": F.lit(1)}),
        (star["part"], {"part": F.lit(1)}),
        (found["customer"], {"customer": F.lit(1), "customer_view": F.col("customers")}),
        (found["supplier"], {"supplier": F.lit(1), "supplier_view": F.col("suppliers")}),
        (found["partsupp"], {"partsupp": F.lit(1), "partsupplier": F.col("offers")}),
        (star["orders"], {"orders": F.lit(1)}),
        (lines, {"lineitem": F.lit(1), "order_lineitem": F.col("orders"),
                 "order_lineitem_part_supplier": F.col("orders") * F.col("offers"),
                 "flat": F.col("customers") * F.col("offers")}),
    ]
    counted = [df.agg(*[F.coalesce(F.sum(rows), F.lit(0)).cast("long").alias(stage) for stage, rows in stages.items()])
               .select(F.inline(F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(stage).alias("rows"))
                                          for stage in stages]))) for df, stages in passes]
    return reduce(DataFrame.unionByName, counted)


def multiplied_lines(star: dict[str, DataFrame]) -> DataFrame:
    """Order lines that yield several flat rows, with the copies that cause it and the price counted too much.

    Rows equal in order key and line number are copies of one line. ``flat_rows`` is the
    product of the copies of the line, of its offer and of its customer.
    """
    lines = star["lineitem"].groupBy("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice").agg(
        F.count(F.lit(1)).alias("line_copies"))
    flat_rows = F.col("line_copies") * F.col("offers") * F.col("customers")
    return (_line_matches(lines, match_counts(star)).withColumn("flat_rows", flat_rows).where("flat_rows > 1")
            .select("l_orderkey", "l_linenumber", "line_copies", F.col("offers").alias("offer_copies"),
                    F.col("customers").alias("customer_copies"), "flat_rows",
                    ((F.col("flat_rows") - 1) * F.col("l_extendedprice")).alias("surplus_price")))


def lost_lines(star: dict[str, DataFrame]) -> DataFrame:
    """Order lines that yield no flat row, each with the first join that loses it as ``reason``.

    Every table is reduced to one row per key first, so no line is multiplied.
    """
    places = geo(star["nation"], star["region"], "g").select(F.col("g_nationkey_").alias("_nation")).distinct()

    def placed(df: DataFrame, key: str, nation: str, name: str) -> DataFrame:
        """Each key, and whether any of its rows has a known nation and region."""
        return df.join(places, F.col(nation) == F.col("_nation"), "left").groupBy(F.col(key).alias(f"_{name}")).agg(
            F.max(F.col("_nation").isNotNull()).alias(f"_{name}_placed"))

    customers = placed(star["customer"], "c_custkey", "c_nationkey", "customer")
    suppliers = placed(star["supplier"], "s_suppkey", "s_nationkey", "supplier")
    orders = (star["orders"].join(customers, F.col("o_custkey") == F.col("_customer"), "left")
              .groupBy(F.col("o_orderkey").alias("_order"))
              .agg(F.max(F.col("_customer").isNotNull()).alias("_customer_known"),
                   F.max(F.coalesce("_customer_placed", F.lit(False))).alias("_customer_placed")))
    parts = star["part"].select(F.col("p_partkey").alias("_part")).distinct()
    offers = star["partsupp"].select(F.col("ps_partkey").alias("_offer"), F.col("ps_suppkey").alias("_by")).distinct()
    reason = (F.when(F.col("_order").isNull(), "order").when(F.col("_part").isNull(), "part")
              .when(F.col("_supplier").isNull(), "supplier").when(F.col("_offer").isNull(), "offer")
              .when(~F.col("_supplier_placed"), "supplier_nation").when(~F.col("_customer_known"), "customer")
              .when(~F.col("_customer_placed"), "customer_nation"))
    return (star["lineitem"].join(parts, F.col("l_partkey") == F.col("_part"), "left")
            .join(suppliers, F.col("l_suppkey") == F.col("_supplier"), "left")
            .join(offers, (F.col("l_partkey") == F.col("_offer")) & (F.col("l_suppkey") == F.col("_by")), "left")
            .join(orders, F.col("l_orderkey") == F.col("_order"), "left")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice", "reason"))
