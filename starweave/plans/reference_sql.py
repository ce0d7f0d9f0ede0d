"""Building blocks for the DuckDB reference SQL that tests compare jobs with.

Each job module keeps its own reference query as a top-level constant; this
module only holds the shared pieces they are assembled from: the strict date
reading and the flat table as a common table expression over the extracts,
which are registered under their stored names.
"""

from __future__ import annotations


def sql_date(col: str) -> str:
    """DuckDB: strict YYYY-MM-DD text to DATE, null otherwise."""
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_STRPTIME({col}, '%Y-%m-%d')::DATE END)")


# The flat fact table over the stored extracts, 53 columns in order.
FLAT_SQL = """
SELECT o.o_orderkey, o.o_custkey, o.o_orderstatus, o.o_totalprice,
       o.o_orderdate || 'T00:00:00.000Z' AS o_orderdate, o.o_orderpriority, o.o_clerk,
       o.o_shippriority, o.o_comment,
       l.l_partkey, l.l_suppkey, l.l_linenumber, l.l_quantity, l.l_extendedprice, l.l_discount,
       l.l_tax, l.l_returnflag, l.l_linestatus, l.l_shipdate, l.l_commitdate, l.l_receiptdate,
       l.l_shipinstruct, l.l_shipmode, l.l_comment, substr(o.o_orderdate, 1, 4) AS order_year,
       ps.ps_partkey, ps.ps_suppkey, ps.ps_availqty, ps.ps_supplycost, ps.ps_comment,
       s.s_name, s.s_address, s.s_phone, s.s_acctbal, s.s_comment, sn.n_name AS s_nation,
       sr.r_name AS s_region,
       p.p_name, p.p_mfgr, p.p_brand, p.p_type, p.p_size, p.p_container, p.p_retailprice, p.p_comment,
       c.c_name, c.c_address, c.c_phone, c.c_acctbal, c.c_mktsegment, c.c_comment,
       cn.n_name AS c_nation, cr.r_name AS c_region
FROM order_line l
JOIN purchase o ON l.l_orderkey = o.o_orderkey
JOIN offer ps ON l.l_partkey = ps.ps_partkey AND l.l_suppkey = ps.ps_suppkey
JOIN product p ON ps.ps_partkey = p.p_partkey
JOIN maker s ON ps.ps_suppkey = s.s_suppkey
JOIN geo_nation sn ON s.s_nationkey = sn.n_nationkey
JOIN geo_region sr ON sn.n_regionkey = sr.r_regionkey
JOIN buyer c ON o.o_custkey = c.c_custkey
JOIN geo_nation cn ON c.c_nationkey = cn.n_nationkey
JOIN geo_region cr ON cn.n_regionkey = cr.r_regionkey
"""


def with_flat(body: str) -> str:
    """A query over ``flat`` with the flat table defined in front of it."""
    return f"WITH flat AS ({FLAT_SQL})\n{body}"
