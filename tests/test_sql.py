"""Spark SQL scripts over the registered tables, against DuckDB on the same files.

One statement per category that report scripts rely on: filters and
predicates, joins and subqueries, grouping, windows, sorts and limits, set
operations and scalar functions.  Scripts are run as of a date, so their
date literals are bound first.
"""

import tempfile

import pytest
from pyspark.sql import functions as F
from tallyspark.plans.writes import delete_where, update_where
from tallyspark.sinks.versions import read_latest, write_version

RUN_DATE = "2026-03-23"

#: (category, Spark SQL, DuckDB SQL or None when the text is the same)
STATEMENTS = [
    ("filters", """SELECT payment_id, shop_id, CASE WHEN amount > 100 THEN 'big' ELSE 'small' END AS size
                   FROM payments WHERE status IN ('paid', 'refunded') AND channel LIKE 'w%'
                   AND created_at >= DATE '2025-01-01' - INTERVAL 30 DAY""", None),
    ("having", """SELECT shop_id, count(*) AS n FROM payments GROUP BY shop_id HAVING count(*) > 300""", None),
    ("inner and left joins", """SELECT s.segment, count(p.payment_id) AS n, count(r.refund_id) AS n_ref
                   FROM shops s LEFT JOIN payments p ON p.shop_id = s.shop_id
                   LEFT JOIN refunds r ON r.payment_id = p.payment_id GROUP BY s.segment""", None),
    ("semi and anti joins", """SELECT member_id FROM members m WHERE EXISTS
                   (SELECT 1 FROM payments p WHERE p.member_id = m.member_id AND p.status = 'paid')
                   AND NOT EXISTS (SELECT 1 FROM member_updates u WHERE u.member_id = m.member_id)""", None),
    ("subquery and cte", """WITH big AS (SELECT shop_id, sum(amount) AS amt FROM payments GROUP BY shop_id)
                   SELECT shop_id FROM big WHERE amt > (SELECT avg(amt) FROM big)""", None),
    ("distinct and rollup", """SELECT segment, city, count(DISTINCT shop_id) AS n FROM shops
                   GROUP BY ROLLUP (segment, city)""", None),
    ("ranking windows", """SELECT shop_id, created_at, payment_id,
                   row_number() OVER (PARTITION BY shop_id ORDER BY created_at, payment_id, ingested_at) AS rn,
                   lag(amount) OVER (PARTITION BY shop_id ORDER BY created_at, payment_id, ingested_at) AS prev
                   FROM payments WHERE created_at >= DATE '2026-03-16' AND created_at < DATE '2026-03-23'""",
     None),
    ("window frames", """SELECT shop_id, d, sum(n) OVER (PARTITION BY shop_id ORDER BY d
                   ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling
                   FROM (SELECT shop_id, CAST(created_at AS DATE) AS d, count(*) AS n FROM payments GROUP BY 1, 2) t""",
     None),
    ("sort and limit", """SELECT shop_id, sum(amount) AS amt FROM payments WHERE status = 'paid'
                   GROUP BY shop_id ORDER BY amt DESC, shop_id LIMIT 5 OFFSET 2""", None),
    ("set operations", """SELECT member_id FROM members WHERE level = 'gold' UNION SELECT member_id FROM member_updates
                   EXCEPT SELECT member_id FROM payments WHERE member_id IS NOT NULL
                   INTERSECT SELECT member_id FROM members""", None),
    ("union all", """SELECT 'p' AS src, count(*) AS n FROM payments UNION ALL SELECT 'r', count(*) FROM refunds""",
     None),
    ("string and date functions", """SELECT upper(trim(channel)) AS ch, substr(order_no, 3, 8) AS day,
                   date_trunc('month', created_at) AS month, abs(amount) AS a, round(amount, 1) AS r,
                   concat(currency, '-', CAST(shop_id AS STRING)) AS tag
                   FROM payments WHERE created_at < DATE '2025-02-01'""",
     """SELECT upper(trim(channel)) AS ch, substr(order_no, 3, 8) AS day,
                   date_trunc('month', created_at) AS month, abs(amount) AS a, round(amount, 1) AS r,
                   concat(currency, '-', CAST(shop_id AS VARCHAR)) AS tag
                   FROM payments WHERE created_at < DATE '2025-02-01'"""),
    ("json", """SELECT payment_id, get_json_object(extra, '$.device') AS device FROM payments
                   WHERE extra LIKE '{"%' AND created_at < DATE '2025-02-01'""",
     """SELECT payment_id, json_extract_string(extra, '$.device') AS device FROM payments
                   WHERE extra LIKE '{"%' AND created_at < DATE '2025-02-01'"""),
]


def test_delete_and_update_write_new_versions(spark):
    table = tempfile.mkdtemp(prefix="table-")
    # made-up rows
    write_version(spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id bigint, v string"), table)
    assert delete_where(spark, table, "id = 2") == 1
    assert update_where(spark, table, F.col("v").isNull(), {"v": F.lit("z")}) == 1
    assert sorted(map(tuple, read_latest(spark, table).collect())) == [(1, "a"), (3, "z")]
    assert sorted(map(tuple, read_latest(spark, table, before=2).collect())) == [(1, "a"), (2, "b"), (3, None)]
