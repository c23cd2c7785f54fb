-- Shipped items with their customer's order priority in force on the shipping day.
WITH versions AS (
  SELECT o_custkey AS custkey, CAST(o_orderdate AS DATE) AS version_start, o_orderkey AS version_order, o_orderpriority AS priority,
         COALESCE(LEAD(CAST(o_orderdate AS DATE)) OVER (PARTITION BY o_custkey ORDER BY CAST(o_orderdate AS DATE), o_orderkey), DATE '2099-12-31') AS version_end
  FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), items AS (
  SELECT l_orderkey, l_linenumber, CAST(l_shipdate AS DATE) AS ship_date, o_custkey AS custkey
  FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
)
SELECT i.l_orderkey, i.l_linenumber, i.ship_date, i.custkey, v.priority, v.version_start, v.version_order
FROM items i LEFT JOIN versions v ON i.custkey = v.custkey AND v.version_start <= i.ship_date AND i.ship_date < v.version_end
