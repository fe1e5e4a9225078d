"""CSV exports are found by name, keep every value, and are audited by size."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from parcelscope.plans.exports import MIN_ROWS, export_name, load_csv_exports
from parcelscope.sources.lake import Lake
from parcelscope.sources.schemas import RAW_SCHEMAS

# Review texts made up for the test.
TEXTS = [' "good", she said ', "two\nlines", "back\\slash\\", "\\N", "007", "naïve \U0001f600", "a\rb"]


def write(folder, table, rows):
    with open(folder / export_name(table), "w", newline="", encoding="utf-8") as out:
        rows = [RAW_SCHEMAS[table].names, *rows]
        out.writelines(",".join("" if v is None else '"' + str(v).replace('"', '""') + '"' for v in row) + "\n" for row in rows)


@pytest.fixture
def folder(tmp_path):
    for table, schema in RAW_SCHEMAS.items():
        write(tmp_path, table, [])
    write(tmp_path, "raw_order_reviews", [(f"r{i}", "o1", 5, "", text, None, None) for i, text in enumerate(TEXTS)])
    write(tmp_path, "raw_category_translation", [(f"c{i}", "x") for i in range(MIN_ROWS["raw_category_translation"])])
    return tmp_path


def test_values_and_sizes(spark, folder):
    lake = Lake(spark, f"{folder}/lake")
    audit = {r.table_name: r for r in load_csv_exports(spark, str(folder), lake).collect()}
    rows = lake.table("raw_order_reviews").orderBy("review_id").collect()
    assert [r.review_comment_message for r in rows] == TEXTS
    assert {(r.review_score, r.review_comment_title, r.review_creation_date) for r in rows} == {(5, "", None)}
    reviews = audit["raw_order_reviews"]
    assert (reviews.file_name, reviews.row_count, reviews.column_count) == ("order_reviews_dataset.csv", len(TEXTS), 7)
    assert (reviews.null_count, reviews.text_chars) == (2 * len(TEXTS), 4 * len(TEXTS) + sum(map(len, TEXTS)))
    assert (audit["raw_orders"].row_count, audit["raw_orders"].null_count, audit["raw_orders"].text_chars) == (0, 0, 0)
    assert {t for t, r in audit.items() if r.status == "OK"} == {"raw_category_translation"}


def test_missing_export_replaces_nothing(spark, folder, tmp_path_factory):
    lake = Lake(spark, f"{folder}/lake")
    part = tmp_path_factory.mktemp("part")
    write(part, "raw_orders", [])
    with pytest.raises(AnalysisException):
        load_csv_exports(spark, str(part), lake)
    assert not lake.exists("raw_orders")
