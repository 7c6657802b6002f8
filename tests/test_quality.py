"""Versions within column groups, on small hand-made deliveries (all values made up for the test)."""

from weblogs.catalog import HITS
from weblogs.plans.quality import conflicts, differing_lines, line_kinds

DAY = "2024-03-10"


def line(key, **fields):
    values = {"watchID": key, "date": DAY, **fields}
    return "\t".join(values.get(name, "") for name in HITS.group(1).names)


def staged(spark):
    rows = [
        ("1", line("1", title="a")), ("1", line("1", title="a")),
        ("2", line("2", title="a")), ("2", line("2", title="b", date="2024-03-11")),
        # Different texts of the same values are one version.
        ("3", line("3", pageViewID="7")), ("3", line("3", pageViewID=" 7")), ("3", line("3", pageViewID="7") + "\textra"),
        ("4", "4"),
    ]
    return spark.createDataFrame([(key, 1, text) for key, text in rows], "watchID string, group_no int, line string")


def test_only_different_lines_are_typed(spark):
    lines = staged(spark)
    assert sorted(r.watchID for r in differing_lines(lines, HITS).collect()) == ["2", "2", "3", "3", "3"]
    alike = line_kinds(lines, HITS).where("NOT differ").collect()
    assert sorted((r.watchID, str(r.date)) for r in alike) == [("1", DAY), ("4", "None")]


def test_conflicts_name_the_differing_columns(spark):
    found = conflicts(staged(spark), HITS).collect()
    assert [(r.group_no, r.key, r.versions, r.differing) for r in found] == [(1, "2", 2, ["date", "title"])]
