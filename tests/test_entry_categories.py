"""Docket entries get the category that their description's opening stands for."""

from docketlens.jobs import models
from docketlens.modeling.entry_categories import fill_entry_categories
from docketlens.sources.tables import read_table

COLUMNS = "filing_id long, category string, description string"


def _filled(spark, rows):
    return {r.filing_id: (r.label, r.predicted) for r in fill_entry_categories(spark.createDataFrame(rows, COLUMNS)).collect()}


def test_openings_decide_and_labels_are_those_that_rows_agree_on(spark):
    rows = [(5 * n + 1, " Motion\t", f"MOTION to compel discovery (No. {n})") for n in range(20)]
    rows += [(5 * n + 2, "order", f"ORDER on motion to compel (No. {n}). Attachments: motion to dismiss, motion to compel") for n in range(30)]
    rows += [(1000, None, "Motion to compel discovery by the defendant. Attachments: order, order on motion, order on motion"), (1005, "  ", None),
             (1010, "order", "ORDER on motion"), (1010, "ORDER ", "ORDER on motion"), (1010, None, None),
             (1015, "order", "MOTION to compel"), (1015, "motion", "MOTION to compel"), (1020, "notice", "")]
    found = _filled(spark, rows + rows[:25])
    assert len(found) == 55
    assert found[1] == ("motion", "motion") and found[2] == ("order", "order")
    assert found[1000] == (None, "motion")
    assert found[1005] == (None, "order")
    assert found[1010] == ("order", "order")
    assert found[1015] == (None, "motion")
    assert found[1020] == ("notice", "order")


def test_nothing_is_predicted_without_labels_to_learn_from(spark):
    assert _filled(spark, []) == {}
    assert _filled(spark, [(5, "order", "ORDER"), (6, None, "ORDER")]) == {5: ("order", None), 6: (None, None)}
    assert _filled(spark, [(1, "order", "ORDER"), (5, None, "MOTION")]) == {1: ("order", "order"), 5: (None, "order")}


def test_held_out_entries_are_read_right_and_reruns_agree(spark, odd):
    found = models.fill_entry_categories(spark, odd).collect()
    filings = read_table(spark, odd, "filings")
    described = {r.filing_id for r in filings.where("description is not null").select("filing_id").distinct().collect()}
    held_out = [r for r in found if r.label and r.filing_id % 5 == 0 and r.filing_id in described]
    assert len(found) == filings.select("filing_id").distinct().count() and len(held_out) >= 1000
    assert sum(r.label == r.predicted for r in held_out) >= 0.9 * len(held_out)
    assert {r.predicted for r in found} <= {r.label for r in found if r.label and r.filing_id % 5}
    assert set(found) == set(models.fill_entry_categories(spark, odd).collect())
