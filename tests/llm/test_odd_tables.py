"""Tables with null and repeated keys, and with columns named like those used inside the operators.

All texts, pages and vectors here are made up for the tests.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterflow.llm.archives import archive_pages
from meterflow.llm.decontamination import remove_leaks
from meterflow.llm.embeddings import link_embeddings
from meterflow.llm.licences import scan_licences
from meterflow.llm.packing import pack_documents
from meterflow.llm.passages import remove_later_passages
from meterflow.llm.quality import classify_quality, drop_low_quality
from meterflow.llm.queries import rank_file
from meterflow.llm.sharding import assign_shards
from meterflow.llm.simhash import drop_near_copies, simhash_groups
from meterflow.llm.suffixes import remove_repeats
from meterflow.llm.wrappers import extract_text
from meterflow.sources.tables import work_dir

LONG = " ".join(f"w{i}" for i in range(90))
ROWS = [(1, LONG), (1, LONG), (1, "other text"), (None, LONG), (None, None), (None, ""), (2, None), (3, "plain words here")]
INNER = [
    "_key", "_vector", "_gone", "_row", "doc", "anchor", "content", "bytes", "group", "id", "size", "digest", "hash", "rest", "word", "a", "b",
    "node", "component", "component_id", "kept", "value", "key", "rank", "start", "length", "first", "copies", "windows", "item_id", "score",
]


def crowded(df):
    """The table with more columns, whose names the operators use themselves."""
    return df.select("*", *(F.lit("x").alias(c) for c in INNER))


@pytest.fixture(scope="module")
def docs(spark):
    return crowded(spark.createDataFrame(ROWS, "doc_id long, text string"))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (1, 1), (3, 0), (None, 1), (2, None)], "doc_id long, quality int")


@pytest.mark.parametrize(
    "operator",
    [remove_repeats, remove_later_passages, simhash_groups, scan_licences, lambda d: pack_documents(d, rank_file()), lambda d: assign_shards(d, "doc_id", 4)],
)
def test_every_row_has_a_result(docs, operator):
    assert Counter(r.doc_id for r in operator(docs).select("doc_id").collect()) == Counter(i for i, _ in ROWS)


def test_every_row_has_a_score(docs, labels):
    assert Counter(r.doc_id for r in classify_quality(docs, labels).collect()) == Counter(i for i, _ in ROWS)


def test_filters_keep_columns_and_clean_rows(spark, docs, labels):
    accepted = drop_low_quality(docs, labels)
    assert accepted.columns == docs.columns and accepted.count() <= len(ROWS)
    distinct = drop_near_copies(docs)
    assert distinct.columns == docs.columns
    assert Counter(r.text or "" for r in distinct.collect()) == Counter([LONG, "other text", "", "plain words here"])
    benchmark = spark.createDataFrame([(None, LONG), (7, LONG), (7, None)], "item_id long, text string")
    clean = remove_leaks(docs, benchmark)
    # Rows that share a key go together, those without a key too.
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [2, 3]


def test_vectors_with_null_and_repeated_keys(spark):
    rows = [
        (1, [1.0, 0.0]), (1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [1.0, 0.01]), (2, [1.0, 0.02]),
        (None, [-1.0, 0.0]), (None, [-1.0, 0.01]), (3, None), (None, None),
    ]
    found = link_embeddings(crowded(spark.createDataFrame(rows, "vec_id long, embedding array<double>")))
    assert Counter(tuple(r) for r in found.collect()) == Counter([
        (1, 2, 1, True), (1, 1, 1, True), (1, 1, 1, True), (None, 2, 1, False), (2, 2, 1, False),
        (None, 1, None, True), (None, 1, None, True), (3, 0, 3, True), (None, 0, None, True),
    ])


def test_vectors_with_text_keys(spark):
    rows = [("b", [1.0, 0.0]), ("a", [1.0, 0.01]), ("c", [0.0, 1.0])]
    found = link_embeddings(spark.createDataFrame(rows, "vec_id string, embedding array<double>"))
    assert {tuple(r) for r in found.collect()} == {("b", 1, "a", False), ("a", 1, "a", True), ("c", 0, "c", True)}


def test_pages_without_a_key_are_archived(spark):
    rows = [(None, "u", "same"), (None, "u", "same"), (4, "u", "same"), (4, "u", "other"), (None, None, "alone"), (None, None, None)]
    pages = crowded(spark.createDataFrame(rows, "page_id long, url string, html string"))
    index = archive_pages(pages, work_dir(spark, "archives")).collect()
    assert Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in index) == Counter([
        (None, 4, "revisit", 4), (None, 4, "revisit", 4), (4, 4, "response", None), (4, 5, "response", None),
        (None, 5, "response", None), (None, 0, "response", None),
    ])
    assert extract_text(pages).count() == len(rows)
