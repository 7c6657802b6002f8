"""One type per exported field, from made-up parts."""

from weblogs.plans.exports import field_types

PARTS = {
    ("hits", 1, 0): ["\ufeffym:pv:id\tym:pv:when\tym:pv:price\tym:pv:none", "1\t2024-03-04\t5\t", "-2\t2024-02-30\t\t", "3\t\t7\t\textra"],
    ("hits", 1, 1): ["ym:pv:id\tym:pv:when\tym:pv:price\tym:pv:none"],
    ("hits", 2, 0): ["ym:pv:price\tym:pv:id", "1.50\t9223372036854775808", "2.25"],
    ("visits", 3, 0): ["ym:s:id\tym:s:when\tym:s:day", "9\t2024-03-04 10:00:00\t2024-03-04", "\t2024-03-04 23:59:59\t2024-12-31"],
    ("visits", 4, 0): ["ym:s:id\tym:s:when", "8\t0000-00-00 00:00:00"],
}


def test_types_over_all_parts_and_of_single_ones(spark):
    rows = [(*part, n, line) for part, lines in PARTS.items() for n, line in enumerate(lines)]
    rows += [("hits", 1, 0, 1, "1\t2024-0"), ("hits", 9, 0, 1, "no header")]
    found = field_types(spark.createDataFrame(rows, "source string, request_id long, part_number int, line_no int, line string"))
    assert {(r.source, r.field): (r.type, r.part_types, r.parts) for r in found.collect()} == {
        ("hits", "id"): ("string", ["bigint", "string"], 3),
        ("hits", "when"): ("string", ["string"], 2),
        ("hits", "price"): ("decimal", ["bigint", "decimal"], 3),
        ("hits", "none"): (None, [], 2),
        ("visits", "id"): ("bigint", ["bigint"], 2),
        ("visits", "when"): ("string", ["string", "timestamp"], 2),
        ("visits", "day"): ("date", ["date"], 1),
    }
