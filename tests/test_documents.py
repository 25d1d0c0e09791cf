"""All documents in these tests, including the malformed ones, are synthetic."""

import json

import pytest

from starfold.jobs.directory import export_city, export_nearby, upsert_businesses
from starfold.operators.directory import NearbySearch
from starfold.schema import DOCUMENTS
from starfold.sources.documents import parse_businesses
from starfold.sources.tables import read_table
from tests.support import assert_same_rows, get_executed_plan, collect_rows


def parse_documents(spark, documents):
    df = spark.createDataFrame(list(enumerate(documents)), DOCUMENTS)
    return parse_businesses(df).sort("doc_id").collect()


def test_document_must_be_single_valid_json_object(spark):
    valid = '{"name": "A"}'
    malformed = [
        *(
            valid + suffix
            for suffix in (" x", ",", "]", "}", "," + valid, valid, '],"x":[{}')
        ),
        *(valid[:length] for length in range(len(valid))),
        *("null", "7", '"text"', f"[{valid}]", "{'name': 'A'}", '{"name": "A",}'),
        *(
            '{"name": "A", "latitude": NaN}',
            '{"name": "A", "city": "\t"}',
            '{"name": "\\q"}',
        ),
        '{"name": "A", "extra": "\\q"}',
    ]
    for row in parse_documents(spark, malformed):
        assert row.readable is False and set(row[3:]) == {None}, row
    assert all(
        row.readable
        for row in parse_documents(spark, ["{}", f" \n{valid}\t", '{"corrupt": 1}'])
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    invalid_values = {
        "business_id": ["1.0", "1e2", '"1"', str(2**63), "true"],
        "name": ["5", "false", '["A"]', '{"name": "A"}', '{"twice": 1, "twice": 2}'],
        "latitude": ['"33.1"', '"NaN"', "true", "[1]"],
        "categories": ['"Food"', '["Food", 1]', '[["Food"]]', "{}"],
    }
    cases = [
        (field, value) for field, values in invalid_values.items() for value in values
    ]
    rows = parse_documents(
        spark, [f'{{"{field}": {value}, "city": "C"}}' for field, value in cases]
    )
    for (field, _), row in zip(cases, rows):
        assert (row.readable, row[field], row.city) == (True, None, "C"), row


def test_values_are_decoded_without_normalization(spark):
    first, second = parse_documents(
        spark,
        [
            '{"owner": {"city": "X"}, "City": "Y", "n\\u0061me": " Caf\\u00e9 ", "latitude": 200,'
            f' "longitude": -1.5e1, "business_id": {2**63 - 1}, "categories": ["b", null, "b"]}}',
            '{"categories": [], "name": "one", "name": "two"}',
        ],
    )
    assert first[3:] == (
        2**63 - 1,
        " Café ",
        None,
        None,
        None,
        200.0,
        -15.0,
        ["b", None, "b"],
    )
    assert second.categories == [] and second.name in ("one", "two")


def test_filtered_scan_parses_each_document_once(spark, odd_dir):
    parsed = parse_businesses(read_table(spark, odd_dir, "business_docs"))
    assert (
        get_executed_plan(parsed.filter("city = 'Pole' AND latitude > 0")).count(
            "from_json"
        )
        == 1
    )


@pytest.fixture
def collection(tmp_path):
    coords = {"latitude": 10, "longitude": 179.99}
    documents = [
        {
            "name": "A & B, $1",
            "city": "Elm",
            "state": 5,
            "categories": ["Food", "Bars"],
            **coords,
        },
        {
            "city": "Elm",
            "full_address": "2 Oak",
            "state": "ZV",
            "categories": ["Bars", None],
        }
        | coords,
        {"name": "Fine", "city": "elm", "categories": ["Specialty Food"], **coords},
        {
            "name": "Far",
            "city": "Elm ",
            "categories": ["Food"],
            "latitude": 11,
            "longitude": 180,
        },
    ]
    path = tmp_path / "businesses.jsonl"
    path.write_text("\n".join([*map(json.dumps, documents), '{"city": "Elm", "na']))
    return str(path)


def test_city_export_is_exact_and_unquoted(spark, collection, tmp_path):
    actual = export_city(spark, "Elm", collection, str(tmp_path / "out"))
    expected_lines = ["A & B, $1$None$Elm$None", "None$2 Oak$Elm$ZV"]
    assert_same_rows(actual, enumerate(expected_lines, start=1))
    assert_same_rows(spark.read.text(str(tmp_path / "out")), zip(expected_lines))


@pytest.mark.parametrize(
    ("search", "names"),
    [
        (NearbySearch(["Food", "Bars"], 10, -179.99, 5), ["A & B, $1", "None"]),
        (NearbySearch(["Food"], 10, 179.99, 0), ["A & B, $1"]),
        (NearbySearch([], 10, 179.99, 5000), []),
    ],
)
def test_nearby_export(spark, collection, tmp_path, search, names):
    export_nearby(spark, search, collection, str(tmp_path / "out"))
    assert_same_rows(spark.read.text(str(tmp_path / "out")), zip(names))


def test_upsert_businesses_is_idempotent(spark, database, odd_dir):
    with database.change() as txn:
        txn.replace("businesses", read_table(spark, odd_dir, "businesses"))
    documents = read_table(spark, odd_dir, "business_docs")
    upsert_businesses(database, documents)
    first_run_rows = collect_rows(database.read("businesses"))
    assert (
        upsert_businesses(database, documents).filter("outcome = 'inserted'").isEmpty()
    )
    assert_same_rows(database.read("businesses"), first_run_rows)
    invalid_df = parse_businesses(documents).filter("business_id IS NULL")
    assert_same_rows(
        database.read("document_quarantine"), invalid_df["doc_id", "doc", "readable"]
    )
